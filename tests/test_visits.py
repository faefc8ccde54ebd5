"""Visits, funnels, display clicks and retention against plain Python over small random traffic (made up here)."""

import random
from collections import Counter, defaultdict

import pytest
from builders import BASE_MS, DAY, page, topic

from shoptide.operators import logs, visits

STEPS = visits.FUNNEL_STEPS


@pytest.fixture(scope="module")
def traffic(spark):
    rng = random.Random(7)
    events = []
    for msg_id in range(600):
        # Times repeat and jump over minutes and days; one device sends half of all pages.
        ts = BASE_MS + rng.choice((0, 1, 3)) * DAY + rng.randrange(0, 400_000, 1_000)
        mid = rng.choice(("busy", "busy", "a", "b", None))
        displays = [
            {"display_type": rng.choice(("query", None)), "item": str(rng.randrange(3)), "item_type": rng.choice(("sku_id", "activity_id")), "pos_id": 1, "order": 1}
            for _ in range(rng.randrange(3))
        ]
        events.append(page(mid, ts, rng.choice((*STEPS, "home")), rng.choice((None, "", "home", "home", "home", "home", "home")),
                           item=str(rng.randrange(3)), displays=displays, during=rng.choice((None, 5)), ch=rng.choice("xy")))
    messages = list({repr(e): (i, e) for i, e in reversed(list(enumerate(events)))}.values())
    classified = logs.valid_events(logs.classify_logs(logs.log_messages(topic(spark, messages)))).persist()
    devices = defaultdict(list)
    for msg_id, e in sorted(messages, key=lambda m: (m[1]["ts"], m[0])):
        devices[e["common"]["mid"]].append((msg_id, e))
    return classified, devices


def walked(devices):
    """Visits of every device as lists of (msg_id, event)."""
    out = []
    for mid, events in devices.items():
        current = None
        for msg_id, e in events if mid is not None else ():
            if not e["page"].get("last_page_id"):
                current = []
                out.append(current)
            if current is not None:
                current.append((msg_id, e))
    return out


def day_of(ts):
    return (ts + 28_800_000) // DAY


def test_visits_hold_all_pages_up_to_the_next_entry(traffic):
    events, devices = traffic
    got = {
        r["visit_id"]: (r["mid"], r["ch"], r["start_ts"], r["end_ts"], r["pages"], r["dur_sum"], r["landing_page"], r["exit_page"])
        for r in visits.visits(logs.page_columns(events)).collect()
    }
    want = {
        v[0][0]: (
            v[0][1]["common"]["mid"], v[0][1]["common"]["ch"], v[0][1]["ts"], v[-1][1]["ts"], len(v),
            sum(e["page"]["during_time"] or 0 for _, e in v), v[0][1]["page"]["page_id"], v[-1][1]["page"]["page_id"],
        )
        for v in walked(devices)
    }
    assert got == want and len(want) > 50


def test_funnel_takes_steps_in_order(traffic):
    events, devices = traffic
    steps = ("good_detail", "good_detail", "cart")  # a repeated step needs a second page
    want = Counter()
    for visit in walked(devices):
        reached = 0
        for _, e in visit:
            if reached < len(steps) and e["page"]["page_id"] == steps[reached]:
                reached += 1
        for n in range(len(steps) + 1):
            want[day_of(visit[0][1]["ts"]), visit[0][1]["common"]["ch"], n] += n <= reached
    got = {
        ((r["day"].toordinal() - 719163), r["ch"], r["step_no"]): r["visits"]
        for r in visits.purchase_funnel(logs.page_columns(events), steps).collect()
    }
    assert got == dict(want) and max(v for (_, _, n), v in want.items() if n == 3) > 0


def test_displays_are_clicked_by_the_next_page(traffic):
    events, devices = traffic
    want = defaultdict(lambda: [0, 0])
    for mid, rows in devices.items():
        for i, (_, e) in enumerate(rows):
            following = rows[i + 1][1]["page"] if mid is not None and i + 1 < len(rows) else {}
            for d in e["displays"]:
                if d["item_type"] == "sku_id":
                    cell = want[day_of(e["ts"]), d["display_type"], d["pos_id"]]
                    cell[0] += 1
                    cell[1] += following.get("page_id") == "good_detail" and following["item"] == d["item"]
    got = {
        (r["day"].toordinal() - 719163, r["display_type"], r["pos_id"]): [r["displays"], r["clicks"]]
        for r in visits.display_clicks(events).collect()
    }
    assert got == dict(want) and sum(c for _, c in want.values()) > 0


def test_retention_counts_devices_once_a_day(traffic):
    events, devices = traffic
    days = defaultdict(set)
    for visit in walked(devices):
        days[visit[0][1]["common"]["mid"]].add(day_of(visit[0][1]["ts"]))
    want = Counter((min(seen), day - min(seen)) for seen in days.values() for day in seen)
    rows = visits.retention(logs.page_columns(events)).collect()
    assert {(r["cohort_day"].toordinal() - 719163, r["day_no"]): r["visitors"] for r in rows} == want
    for r in rows:
        assert r["cohort_size"] == want[r["cohort_day"].toordinal() - 719163, 0]
        assert r["rate"] == r["visitors"] / r["cohort_size"]


def test_empty_traffic_gives_no_rows(spark):
    events = logs.valid_events(logs.classify_logs(logs.log_messages(topic(spark, []))))
    pages = logs.page_columns(events)
    for result in (visits.visits(pages), visits.purchase_funnel(pages), visits.display_clicks(events), visits.retention(pages)):
        assert result.collect() == []
