"""Daily visitors, bounces and windowed traffic statistics."""

import random

from builders import BASE_MS, DAY, page, topic
from pyspark.sql import functions as F

from shoptide.operators import logs, traffic
from shoptide.plans.inputs import Inputs


def _pages(spark, payloads):
    return logs.page_columns(logs.repaired_events(logs.log_messages(topic(spark, payloads))))


def test_unique_visits_first_entry_per_day(spark):
    pages = _pages(spark, [
        (1, page("m", BASE_MS + 5)), (2, page("m", BASE_MS)),
        (3, page("m", BASE_MS + DAY, last="home")),
        (4, page("m", BASE_MS + 2 * DAY, last="")),
    ])
    got = sorted((str(r["visit_date"]), r["msg_id"]) for r in traffic.unique_visits(pages).collect())
    assert got == [("2021-06-01", 2), ("2021-06-03", 4)]


def test_bounce_boundaries(spark):
    pages = _pages(spark, [
        (1, page("a", BASE_MS)), (2, page("a", BASE_MS + 9_999, last="home")),
        (3, page("b", BASE_MS)), (4, page("b", BASE_MS + 10_000, last="home")),
        (5, page("c", BASE_MS)), (6, page("c", BASE_MS + 5_000)),
        (7, page("d", BASE_MS)), (8, page("d", BASE_MS, page_id="x")),
    ])
    got = sorted(r["msg_id"] for r in traffic.bounces(pages, 10_000).collect())
    # b's next page is exactly 10 s later; c's second entry has no follower;
    # d's first entry is followed at the same ts by a larger msg_id.
    assert got == [3, 6, 8]


def test_bounces_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    payloads, i = [], 0
    for mid in ("a", "b", "c"):
        t = BASE_MS
        for _ in range(40):
            t += rnd.choice([0, 1, 500, 2_000, 9_999, 10_000, 30_000])
            i += 1
            payloads.append((i, page(mid, t, page_id=f"p{i}", last=rnd.choice([None, "", "home"]))))
    rows = [(m, p) for m, p in payloads]
    pages = _pages(spark, rows)
    evs = [(p["common"]["mid"], p["ts"], m, p["page"].get("last_page_id")) for m, p in rows]
    for timeout in (1_000, 10_000, 60_000):
        want = set()
        for mid, ts, mid_id, last in evs:
            if last not in (None, ""):
                continue
            followers = [1 for m2, t2, id2, _ in evs if m2 == mid and id2 != mid_id and ts <= t2 < ts + timeout and (t2 > ts or id2 > mid_id)]
            if not followers:
                want.add(mid_id)
        got = {r["msg_id"] for r in traffic.bounces(pages, timeout, bucket_ms=15_000).collect()}
        assert got == want, timeout


def test_window_boundaries_and_visitor_stats(spark):
    pages = _pages(spark, [
        (1, page("m", BASE_MS + 9_999, during=100)),
        (2, page("m", BASE_MS + 10_000, last="home", during=None)),
    ])
    measures = traffic.visitor_measures(pages, traffic.unique_visits(pages), traffic.bounces(pages))
    rows = traffic.visitor_stats(measures, emitted_at=F.lit(0)).orderBy("stt").collect()
    assert [(r["stt"], r["pv_ct"], r["sv_ct"], r["uv_ct"], r["uj_ct"], r["dur_sum"]) for r in rows] == [
        ("2021-06-01 08:00:00", 1, 1, 1, 0, 100),
        ("2021-06-01 08:00:10", 1, 0, 0, 0, 0),
    ]


def test_bounce_sweep_never_grows_with_timeout(spark):
    pages = _pages(spark, [(i, page("m", BASE_MS + i * 7_000)) for i in range(1, 20)])
    rows = traffic.bounce_sweep(pages, (1_000, 7_000, 8_000, 60_000)).orderBy("timeout_ms").collect()
    bounces = [r["bounces"] for r in rows]
    assert bounces == sorted(bounces, reverse=True)
    assert bounces[0] == 19 and bounces[-1] == 1


def test_statistics_parse_the_log_once(spark, tmp_path):
    # A made-up page event.
    page = '{"common": {"mid": "m1", "is_new": "1"}, "page": {"page_id": "home", "during_time": 5}, "ts": 1622500000000}'
    spark.createDataFrame([(1, None, page)], "msg_id long, msg_time timestamp, payload string").write.parquet(f"{tmp_path}/app_log.parquet")
    stats = Inputs(spark, str(tmp_path)).visitor_stats()
    assert "parseJson" not in stats._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["uv_ct"], r["pv_ct"], r["sv_ct"], r["uj_ct"], r["dur_sum"], r["is_new"]) for r in stats.collect()] == [(1, 1, 1, 1, 5, "1")]
