"""Streaming jobs: resume without loss or repeats, live rules, stream equals batch."""

import json
import os
import time

from builders import BASE_MS, DAY, change, page, rules, topic
from pyspark.sql import functions as F
from sample_data import data_dir

from shoptide.operators import dims, logs
from shoptide.plans import jobs
from shoptide.plans.inputs import Inputs
from shoptide.streaming import live
from shoptide.streaming.late import LateRows
from shoptide.streaming.topics import land_topic


def test_archive_resumes_without_repeats(spark, scratch_dir):
    first = topic(spark, [(1, page("a", BASE_MS)), (2, page("a", BASE_MS + 1)), (2, page("a", BASE_MS + 1))])
    second = topic(spark, [(3, "broken {"), (2, page("a", BASE_MS + 1))])  # made-up broken line and a redelivery
    src, out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "archive", "ck"))
    first.write.parquet(os.path.join(src, "f1"))
    live._finish(live.log_archive_query(spark, os.path.join(src, "*"), out, ck))
    second.write.parquet(os.path.join(src, "f2"))
    live._finish(live.log_archive_query(spark, os.path.join(src, "*"), out, ck))
    live._finish(live.log_archive_query(spark, os.path.join(src, "*"), out, ck))
    got = sorted((r["msg_id"], r["payload"][:6]) for r in spark.read.parquet(out).collect())
    assert [m for m, _ in got] == [1, 2, 3]


def test_route_rereads_rules_every_batch(spark, scratch_dir):
    src, rp, facts, dims_out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "rules", "facts", "dims", "ck"))
    rule = ("order_info", "insert", "kafka", "dwd_order_info", "id", "id", None)
    rules(spark, [rule]).write.parquet(rp)
    topic(spark, [(1, change("order_info", "insert", {"id": 1, "x": 1})), (2, change("cart_info", "insert", {"id": 2}))]).write.parquet(os.path.join(src, "b1"))
    live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, ck))
    # A rule for cart_info is added while the stream runs; only later changes use it.
    rules(spark, [rule, ("cart_info", "insert", "kafka", "dwd_cart_info", None, None, None)]).write.mode("overwrite").parquet(rp)
    topic(spark, [(3, change("cart_info", "insert", {"id": 3}))]).write.parquet(os.path.join(src, "b2"))
    live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, ck))
    got = sorted((r["msg_id"], r["sink_table"], r["value"]) for r in spark.read.parquet(facts).collect())
    assert got == [(1, "dwd_order_info", '{"id":1}'), (3, "dwd_cart_info", '{"id":3}')]


def test_routing_rewrites_only_touched_buckets(spark, scratch_dir):
    src, rp, facts, dims_out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "rules", "facts", "dims", "ck"))
    rules(spark, [
        ("sku_info", "insert", "hbase", "dim_sku_info", "id,price", None, None),
        ("sku_info", "update", "hbase", "dim_sku_info", "id,price", None, None),
        ("spu_info", "insert", "hbase", "dim_spu_info", "id,spu_name", None, None),
    ]).write.parquet(rp)
    first = [change("sku_info", "insert", {"id": i, "price": 2}) for i in range(1, 9)] + [change("spu_info", "insert", {"id": 7, "spu_name": "s"})]
    topic(spark, list(enumerate(first))).write.parquet(os.path.join(src, "b1"))
    live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, ck))
    store = live.dimension_store(spark, dims_out)
    before = store.newest()
    topic(spark, [(30, change("sku_info", "update", {"id": 1, "price": 3}))]).write.parquet(os.path.join(src, "b2"))
    live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, ck))
    old, new = set(store.read(before).inputFiles()), set(store.read().inputFiles())
    assert len(old - new) == 1 == len(new - old) and len(old) > 3
    latest = {(r["dim_table"], r["pk"]): r["attrs"] for r in dims.stored_state(store.read()).collect()}
    assert len(latest) == 9 and latest["dim_sku_info", "1"] == {"id": "1", "price": "3"} and latest["dim_spu_info", "7"] == {"id": "7", "spu_name": "s"}


def test_renamed_product_shows_on_later_orders_only(spark, scratch_dir):
    src, rp, facts, dims_out, ck, out = (os.path.join(scratch_dir, n) for n in ("topic", "rules", "facts", "dims", "ck", "out"))
    columns = "id,sku_name,price,spu_id,tm_id,category3_id"
    rules(spark, [("sku_info", kind, "hbase", "dim_sku_info", columns, None, None) for kind in ("insert", "update")]).write.parquet(rp)

    def order(at, number):
        time = f"2021-06-01 10:{at:02d}:00"
        head = {"id": number, "user_id": 2, "province_id": 1, "total_amount": 5, "create_time": time}
        line = {"id": 10 * number, "order_id": number, "sku_id": 1, "sku_name": "as ordered", "sku_num": 1, "create_time": time}
        return [change("order_info", "insert", head), change("order_detail", "insert", line)]

    batches = [
        [change("sku_info", "insert", {"id": 1, "sku_name": "old name"}), *order(0, 1)],
        [change("sku_info", "update", {"id": 1, "sku_name": "new name"}), *order(5, 2)],
    ]
    for i, messages in enumerate(batches):  # each batch starts both queries again
        topic(spark, [(10 * i + k, m) for k, m in enumerate(messages)]).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, f"{ck}/route"))
        store = live.dimension_store(spark, dims_out)
        live._finish(live.order_wide_query(spark, os.path.join(src, "*"), lambda: live.current_dimensions(store), out, f"{ck}/wide", messages=f"{out}_topic"))
    assert sorted((r["order_id"], r["sku_name"]) for r in spark.read.parquet(out).collect()) == [(1, "old name"), (2, "new name")]
    sent = [json.loads(r["value"]) for r in spark.read.parquet(f"{out}_topic").collect()]
    assert sorted((m["order_id"], m["sku_name"], m["total_amount"]) for m in sent) == [(1, "old name", 5.0), (2, "new name", 5.0)]


def test_redelivered_changes_are_routed_once(spark, scratch_dir):
    src, rp, facts, dims_out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "rules", "facts", "dims", "ck"))
    rules(spark, [
        ("order_info", "insert", "kafka", "dwd_order_info", None, None, None),
        ("sku_info", "update", "hbase", "dim_sku_info", "id,price", None, None),
    ]).write.parquet(rp)
    order = (1, change("order_info", "insert", {"id": 9, "note": None, "tags": ["x"]}))
    old, new = (2, change("sku_info", "update", {"id": 1, "price": 5})), (3, change("sku_info", "update", {"id": 1, "price": 6}))
    retry = (7, old[1])  # the same change sent again under a new message id
    for name, messages in (("b1", [order, old, new]), ("b2", [order, old, retry])):
        topic(spark, messages).coalesce(1).write.parquet(os.path.join(src, name))
        live._finish(live.route_query(spark, os.path.join(src, "*"), rp, facts, dims_out, ck))
    assert [r["value"] for r in spark.read.parquet(facts).collect()] == ['{"id":9,"note":null,"tags":["x"]}']
    state = dims.stored_state(live.dimension_store(spark, dims_out).read())
    assert [r["attrs"] for r in state.collect()] == [{"id": "1", "price": "6"}]


def test_routed_dimensions_equal_the_batch_job(spark, scratch_dir):
    inputs = Inputs(spark, data_dir("sf0.001"))
    rp, facts, dims_out, ck = (os.path.join(scratch_dir, n) for n in ("rules", "facts", "dims", "ck"))
    inputs.rules.write.parquet(rp)
    store = live.dimension_store(spark, dims_out)
    live.start_dimensions(inputs, store)
    changes = land_topic(inputs.wh.db_changes(), os.path.join(scratch_dir, "topic"), files=2)
    live._finish(live.route_query(spark, changes, rp, facts, dims_out, ck))

    def values(rows):
        return {(r["dim_table"], r["pk"]): {k: v for k, v in r["attrs"].items() if v is not None} for r in rows.collect()}

    assert values(dims.stored_state(store.read())) == values(inputs.dim_rows())


def test_two_callbacks_of_a_payment_give_two_rows(spark, scratch_dir):
    base = data_dir("sf0.001")
    at = "2021-06-01 10:00:00"
    pay = {"id": 7, "order_id": 1, "user_id": 2, "total_amount": 5, "payment_status": "1602", "create_time": at}
    messages = [
        (1, change("order_info", "insert", {"id": 1, "user_id": 2, "province_id": 1, "total_amount": 5, "create_time": at})),
        (2, change("order_detail", "insert", {"id": 3, "order_id": 1, "sku_id": 1, "sku_num": 1, "create_time": at})),
        (3, change("payment_info", "update", {**pay, "callback_time": "2021-06-01 10:01:00"})),
        (4, change("payment_info", "update", {**pay, "callback_time": "2021-06-01 10:02:00"})),
    ]
    changes = land_topic(topic(spark, messages), os.path.join(scratch_dir, "topic"), files=1)
    inputs = Inputs(spark, base)
    lookups = (inputs.wh.table("base_province"), inputs.wh.table("user_info"), inputs.products)
    out = os.path.join(scratch_dir, "out")
    live._finish(live.payment_wide_query(spark, changes, lambda: lookups, out, os.path.join(scratch_dir, "ck")))
    got = sorted((r["payment_id"], r["detail_id"], r["user_id"], r["callback_time"][11:]) for r in spark.read.parquet(out).collect())
    assert got == [(7, 3, 2, "10:01:00"), (7, 3, 2, "10:02:00")]


def test_live_visitor_stats_equal_batch_up_to_late_pages(spark):
    base = data_dir("sf0.01")
    sums = [F.sum(c).alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct")]
    live_rows = live.visitor_stats_live(spark, base)
    got = live_rows.agg(*sums).first()
    want = jobs.visitor_stats(spark, base).agg(*sums).first()
    # Pages behind the 3 s watermark are dropped; nothing is counted twice.
    assert 0.99 * want["pv_ct"] <= got["pv_ct"] <= want["pv_ct"]
    assert (got["uv_ct"], got["sv_ct"], got["uj_ct"]) == (want["uv_ct"], want["sv_ct"], want["uj_ct"])
    assert live_rows.groupBy("stt", "vc", "ch", "ar", "is_new").count().filter("count > 1").count() == 0


def test_live_bounces_equal_batch(spark):
    base = data_dir("sf0.001")
    got = {r["msg_id"] for r in live.user_jump_live(spark, base).collect()}
    batch = {r["msg_id"]: r["ts"] for r in jobs.user_jump_detail(spark, base).collect()}
    assert got <= set(batch)
    # A bounce is only final once the watermark passes its timeout, so entries
    # in the last 13 s of event time stay pending; late entries are dropped.
    last_ts = jobs.page_log(spark, base).agg(F.max("ts")).first()[0]
    late = {r["msg_id"] for r in jobs.late_log_events(spark, base).collect()}
    for msg_id in set(batch) - got:
        assert batch[msg_id] > last_ts - 13_000 or msg_id in late, msg_id


def test_streamed_split_repairs_flags_across_batches(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "out", "ck"))
    topic(spark, [(1, page("m", BASE_MS + DAY, is_new="1")), (2, "{")]).write.parquet(os.path.join(src, "b1"))
    live._finish(live.log_split_query(spark, os.path.join(src, "*"), out, ck))
    topic(spark, [(3, page("m", BASE_MS + 2 * DAY, is_new="1")), (4, page("m", BASE_MS + DAY + 1, is_new="1", page_id="x"))]).write.parquet(os.path.join(src, "b2"))
    live._finish(live.log_split_query(spark, os.path.join(src, "*"), out, ck))
    pages = {r["msg_id"]: r["is_new"] for r in spark.read.parquet(os.path.join(out, "page_log")).collect()}
    assert pages == {1: "1", 3: "0", 4: "1"}
    assert [r["msg_id"] for r in spark.read.parquet(os.path.join(out, "log_rejects")).collect()] == [2]


def test_running_split_equals_batch_on_ordered_input(spark, scratch_dir):
    """Each device's days arrive in order, over several batches and a restart."""
    src, out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "out", "ck"))
    events = [(10 * d + i, page(f"m{i % 4}", BASE_MS + d * DAY + i, is_new="1" if d >= i % 4 or i > 6 else "0")) for d in range(4) for i in range(9)]
    for d in range(4):
        topic(spark, events[9 * d : 9 * d + 9]).coalesce(1).write.parquet(os.path.join(src, f"b{d}"))
        if d != 1:
            live._finish(live.log_split_query(spark, os.path.join(src, "*"), out, ck))
    got = {r["msg_id"]: r["is_new"] for r in spark.read.parquet(os.path.join(out, "page_log")).collect()}
    want = {r["msg_id"]: r["is_new"] for r in logs.repaired_events(logs.log_messages(topic(spark, events))).collect()}
    assert got == want and set(want.values()) == {"0", "1"}
    assert not os.path.exists(os.path.join(out, "state"))


def test_running_bounces_end_at_the_timeout(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "out", "ck"))
    events = [
        (1, page("a", BASE_MS)), (2, page("a", BASE_MS + 9_999, last="home")),  # followed just in time
        (3, page("b", BASE_MS)), (4, page("b", BASE_MS + 10_000)),  # a follower at the timeout is too late
        (5, page("c", BASE_MS)), (6, page("c", BASE_MS, page_id="x")),  # same time: the later message follows
        (7, page(None, BASE_MS)), (8, page("z", BASE_MS + DAY)),
    ]
    topic(spark, events).coalesce(1).write.parquet(os.path.join(src, "b1"))
    live._finish(live.user_jump_query(spark, os.path.join(src, "*"), out, ck))
    assert sorted(r["msg_id"] for r in spark.read.parquet(out).collect()) == [3, 4, 6]


def test_live_orders_and_products_track_batch(spark):
    base = data_dir("sf0.001")
    placed = jobs.order_wide(spark, base).count()
    assert 0.9 * placed <= live.order_wide_live(spark, base).count() <= placed
    cols = ("click_ct", "display_ct", "order_ct", "paid_order_ct", "refund_order_ct", "comment_ct")
    got = live.product_stats_live(spark, base).agg(*[F.sum(c).alias(c) for c in cols]).first()
    want = jobs.product_stats(spark, base).agg(*[F.sum(c).alias(c) for c in cols]).first()
    for c in cols:
        # Items behind their input's watermark are dropped, never double counted.
        assert 0.9 * want[c] <= got[c] <= want[c] + 1, c


def test_late_rows_add_up_over_batches_and_restarts(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, n) for n in ("topic", "out", "ck"))
    late = LateRows(spark, os.path.join(scratch_dir, "late"))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    totals = []
    try:
        # Two pages arrive 100 s behind the watermark, each in a run of its own.
        for i, rows in enumerate(([(1, page("a", BASE_MS + 100_000))], [(3, page("c", BASE_MS))], [(4, page("d", BASE_MS + 5))])):
            topic(spark, rows).write.parquet(os.path.join(src, f"b{i}"))
            query = live._finish(live.user_jump_query(spark, os.path.join(src, "*"), out, ck))
            until = time.monotonic() + 30
            while (str(query.id), str(query.runId)) in late._runs and time.monotonic() < until:
                time.sleep(0.2)  # reports come a moment after the run has ended
            totals.append(late.total(query))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
        spark.streams.removeListener(late)
    assert totals[0] == 0 < totals[1] and totals[2] == 2 * totals[1]


def test_live_payments_equal_batch(spark):
    base = data_dir("sf0.001")
    got = sorted((r["payment_id"], r["detail_id"]) for r in live.payment_wide_live(spark, base).collect())
    want = sorted((r["payment_id"], r["detail_id"]) for r in jobs.payment_wide(spark, base).collect())
    assert set(got) <= set(want) and len(got) == len(set(got))
    assert len(got) >= 0.95 * len(want)
