import random

from shoptide.operators import traffic
from shoptide.streaming.live import bounces_stream

SCHEMA = "msg_id long, mid string, ts long, page_id string, last_page_id string, ar string, ch string, vc string, is_new string"


def test_bounces_of_a_busy_device_join_by_time_spans(spark):
    # Made-up pages, many of them exactly one timeout apart.
    rng = random.Random(7)
    rows = [
        (i, rng.choice(["busy", "busy", "m1", "m2"]), 1_622_500_000_000 + 5_000 * rng.randrange(2_000), "home", rng.choice(["", "cart"]), "a", "c", "v", "0")
        for i in range(600)
    ]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "timestamp_millis(ts) AS et")
    live = bounces_stream(pages, pages, 10_000)
    want = {r["msg_id"] for r in traffic.bounces(pages, 10_000).collect()}
    assert want and sorted(r["msg_id"] for r in live.collect()) == sorted(want)
    assert "_span" in live._jdf.queryExecution().optimizedPlan().toString()
