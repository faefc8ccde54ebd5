"""Change validation, routing, pruning and dimension upserts."""

from builders import change, rules, topic
from pyspark.sql import functions as F

from shoptide.operators import cdc, dims

RULES = [
    ("sku_info", "insert", "HBase", "dim_sku_info", "id, name,price", None, None),
    ("sku_info", "update", "hbase", "dim_sku_info", "id,name,price", "", None),
    ("sku_info", "delete", "hbase", "dim_sku_info", "id,name,price", "id", None),
    ("order_info", "insert", "kafka", "dwd_order_info", None, "id", None),
    ("coupon_use", "insert", "clickhouse", "dws_coupon_use", "", "id", None),
]


def _changes(spark, payloads):
    return cdc.valid_changes(cdc.classify_changes(cdc.change_messages(topic(spark, payloads))))


def test_clean_rejects_and_route(spark):
    msgs = cdc.change_messages(topic(spark, [
        (1, change("order_info", "insert", {})),
        (2, {"type": "insert", "data": {"id": 1}}),
        (3, change("favor_info", "insert", {"id": 1})),
        (4, change("order_info", "bootstrap-insert", {"id": 7, "total_amount": 272.0, "x": None})),
        (5, change("coupon_use", "insert", {"id": 2})),
        (6, "not json"),  # made-up broken line
        (7, change("order_info", "insert", "text")),
    ]))
    rej = {r["msg_id"]: r["reason"] for r in cdc.change_rejects(msgs).collect()}
    assert rej == {1: "no_data", 2: "no_table", 6: "unparsable", 7: "no_data"}
    clean = {r["msg_id"]: r for r in cdc.change_clean(msgs).collect()}
    assert clean[4]["operate_type"] == "insert" and clean[4]["pk"] == "7"
    assert clean[4]["data"] == {"id": "7", "total_amount": "272.0", "x": None}
    routed = cdc.change_routing(msgs, rules(spark, RULES)).collect()
    assert [(r["msg_id"], r["kind"], r["sink_table"], r["sink_pk"]) for r in routed] == [(4, "fact", "dwd_order_info", "id")]


def test_prune_is_exact_match_on_listed_keys(spark):
    ch = _changes(spark, [(1, change("sku_info", "insert", {"id": 1, "name": "n", "x": 3}))])
    routed = cdc.route_changes(ch, rules(spark, RULES)).collect()
    assert routed[0]["data"] == {"id": "1"}  # " name" (with the space) matches no key


def test_provision_trims_columns_and_defaults_key(spark):
    prov = cdc.dim_provision(rules(spark, RULES)).collect()
    assert [(r["dim_table"], r["pk"], r["columns"]) for r in prov] == [("dim_sku_info", "id", ["id", "name", "price"])]


def test_upsert_sets_present_keys_and_delete_removes(spark):
    def state(payloads):
        ev = dims.routed_dim_events(cdc.route_changes(_changes(spark, payloads), rules(spark, RULES)))
        return {r["pk"]: r["attrs"] for r in dims.upsert_state(ev).collect()}

    ins = (1, change("sku_info", "insert", {"id": 5, "price": 1, "name": "a"}))
    upd = (2, change("sku_info", "update", {"id": 5, "price": 3}))
    nul = (3, change("sku_info", "update", {"id": 5, "name": None}))
    dele = (4, change("sku_info", "delete", {"id": 5}))
    assert state([ins]) == {"5": {"id": "5", "price": "1"}}
    assert state([ins, upd]) == {"5": {"id": "5", "price": "3"}}
    assert state([ins, upd, nul]) == {"5": {"id": "5", "price": "3", "name": None}}
    assert state([ins, upd, nul, dele]) == {}
    # Replaying the same changes again changes nothing.
    assert state([ins, upd, nul, ins, upd, nul]) == state([ins, upd, nul])


def test_upsert_keeps_snapshot_columns(spark):
    snap = spark.createDataFrame([(5, "old", "9.50")], "id bigint, name string, price string")
    maps = dims.snapshot_map(snap.select("id", "name", F.col("price").cast("decimal(10,2)").alias("price")), "sku_info")
    ins_rules = cdc.normalise_rules(rules(spark, RULES)).filter(F.col("operate_type") == "insert")
    base = dims.snapshot_cells(dims.snapshot_rows(maps, ins_rules))
    ev = dims.routed_dim_events(cdc.route_changes(_changes(spark, [(1, change("sku_info", "update", {"id": 5, "price": 3.5}))]), rules(spark, RULES)))
    got = {r["pk"]: r["attrs"] for r in dims.upsert_state(ev, base).collect()}
    assert got == {"5": {"id": "5", "name": "old", "price": "3.5"}}
