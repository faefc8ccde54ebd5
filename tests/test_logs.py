"""Log parsing, routing to start/page/reject, display rows and flag repair."""

from builders import BASE_MS, DAY, page, start, topic
from pyspark.sql import functions as F

from shoptide.operators import logs


def _messages(spark, payloads):
    return logs.log_messages(topic(spark, payloads))


def test_split_counts_starts_pages_displays_and_rejects(spark):
    displays = [{"item": "1", "item_type": "sku_id", "display_type": "query", "order": 1, "pos_id": 2},
                {"item": "9", "item_type": "activity_id", "display_type": "promotion", "order": 2, "pos_id": 1}]
    msgs = _messages(spark, [
        (1, start("m1", BASE_MS)),
        (2, {"common": {"mid": "m1"}, "start": {}, "page": {"page_id": "home"}, "ts": BASE_MS + 1}),
        (3, page("m1", BASE_MS + 2, displays=displays)),
        (4, '{"common": {"mid": "m1"}, "ts": 1'),  # deliberately truncated for the test
    ])
    kinds = {r["msg_id"]: r["kind"] for r in logs.log_split(msgs).collect()}
    assert kinds == {1: "start", 2: "page", 3: "page", 4: "reject"}
    shown = logs.display_log(logs.valid_events(logs.classify_logs(msgs))).orderBy("idx").collect()
    assert [(r["msg_id"], r["idx"], r["item_type"], r["display_order"], r["pos_id"]) for r in shown] == [
        (3, 1, "sku_id", 1, 2), (3, 2, "activity_id", 2, 1)]


def test_reject_reasons_and_message_dedup(spark):
    msgs = _messages(spark, [
        (1, ""), (2, ""),  # two empty lines are one message
        (3, "[1, 2]"),
        (4, {"common": "x", "ts": 5}),
        (5, {"common": {"mid": "a"}, "ts": "5"}),
        (6, {"common": {"mid": "a"}, "ts": 1.5}),
        (7, page("a", BASE_MS)), (8, page("a", BASE_MS)),  # producer retry of one payload
    ])
    rej = {r["msg_id"]: r["reason"] for r in logs.log_rejects(msgs).collect()}
    assert rej == {1: "unparsable", 3: "unparsable", 4: "no_common", 5: "no_ts", 6: "no_ts"}
    split = logs.log_split(msgs).collect()
    assert sorted(r["msg_id"] for r in split) == [1, 3, 4, 5, 6, 7]


def test_new_flag_repair_keeps_first_claimed_day(spark):
    msgs = _messages(spark, [
        (1, page("m", BASE_MS, is_new="0")),
        (2, page("m", BASE_MS + DAY, is_new="1", page_id="a")),
        (3, page("m", BASE_MS + DAY + 5, is_new="1", page_id="b")),
        (4, page("m", BASE_MS + 2 * DAY, is_new="1")),
        (5, page(None, BASE_MS, is_new="1")),
    ])
    flags = {r["msg_id"]: r["is_new"] for r in logs.log_split(msgs).collect()}
    assert flags == {1: "0", 2: "1", 3: "1", 4: "0", 5: "1"}
    summary = logs.new_flag_summary(logs.valid_events(logs.classify_logs(msgs))).collect()
    assert [(r["mid"], str(r["first_new_day"]), r["claims"], r["repaired"]) for r in summary] == [
        ("m", "2021-06-02", 3, 1)]


def test_late_events_follow_arrival_order(spark):
    msgs = _messages(spark, [
        (1, page("a", 10_000)), (2, page("a", 20_000)), (3, page("b", 16_999)),
        (4, page("b", 17_000)), (5, page("c", 5_000)),
    ])
    events = logs.valid_events(logs.classify_logs(msgs))
    got = {r["msg_id"]: (r["watermark"], r["lag_ms"]) for r in logs.late_events(events, 3_000, chunk_ids=2).collect()}
    assert got == {3: (17_000, 1), 5: (17_000, 12_000)}
