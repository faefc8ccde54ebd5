"""Order settlement, products bought together, and the history and audit of dimension changes (rows made up here)."""

from decimal import Decimal

from builders import change, rules, topic
from sample_data import data_dir

from shoptide.operators import cdc, dims, orders
from shoptide.plans import jobs


def test_order_settlement_states(spark):
    current = spark.createDataFrame([(i, Decimal(10)) for i in (1, 2, 3, 4)] + [(5, None)], "id long, total_amount decimal(16,2)")
    details = spark.createDataFrame(
        [(1, Decimal(4)), (1, Decimal(6)), (9, Decimal(1)), (None, Decimal(1))], "order_id long, split_total_amount decimal(16,2)"
    )
    payments = spark.createDataFrame(
        [  # message, payment, order, amount, status: of payment 10's callbacks only the last counts
            (1, 10, 1, Decimal(3), "1602"), (2, 10, 1, Decimal(10), "1602"), (3, 11, 2, Decimal(10), "1602"), (4, 11, 2, Decimal(10), "1603"),
            (5, 12, 3, Decimal(9), "1602"), (6, 13, 4, Decimal(6), "1602"), (7, 14, 4, Decimal(6), "1602"), (8, None, 2, Decimal(10), "1602"),
            (9, 15, 5, None, "1602"),
        ],
        "msg_id long, id long, order_id long, total_amount decimal(16,2), payment_status string",
    )
    refunds = spark.createDataFrame([(1, Decimal(2)), (1, Decimal(1)), (1, None)], "order_id long, refund_amount decimal(16,2)")
    rows = {r["order_id"]: r for r in orders.order_settlement(current, details, payments, refunds).collect()}
    assert {k: r["state"] for k, r in rows.items()} == {
        1: "settled", 2: "unpaid", 3: "underpaid", 4: "overpaid", 5: "settled", 9: "no_order"
    }
    assert [rows[1][c] for c in ("line_amount", "paid_amount", "refund_amount", "net_amount")] == [10, 10, 3, 7]


def test_bought_together_counts_an_order_once(spark):
    lines = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (None, 2), (4, None)], "order_id long, sku_id long"
    )
    got = sorted(tuple(r) for r in orders.bought_together(lines, 1).collect())
    assert got == [(1, 1, 3, 2), (2, 1, 1, 1), (3, 1, 1, 2)]


RULES = [(t, op, "hbase", f"dim_{t}", "id,price,size", None, None) for t in ("sku", "spu") for op in ("insert", "update", "delete")]


def test_history_of_a_row(spark):
    changes = [
        (1, change("sku", "update", {"id": 1, "price": "5", "size": None})),  # equal to the snapshot
        (2, change("sku", "update", {"id": 1, "price": "6"})),
        (3, change("sku", "delete", {"id": 1})),
        (4, change("sku", "insert", {"id": 1, "size": "L"})),
        (5, change("sku", "insert", {"id": 2, "price": None})),
        (6, change("sku", "update", {"price": "7"})),  # no key
    ]
    table = rules(spark, RULES)
    routed = cdc.route_changes(cdc.valid_changes(cdc.classify_changes(cdc.change_messages(topic(spark, changes)))), table)
    snapshot = spark.createDataFrame([("dim_sku", "1", {"id": "1", "price": "5"})], "dim_table string, pk string, data map<string,string>")
    got = {
        (r["pk"], r["version"]): ({k: v for k, v in r["attrs"].items() if v is not None}, r["from_msg"], r["to_msg"])
        for r in dims.history(dims.routed_dim_events(routed), snapshot, ["id", "price", "size"]).collect()
    }
    assert got == {
        ("1", 1): ({"id": "1", "price": "5"}, None, 2),
        ("1", 2): ({"id": "1", "price": "6"}, 2, 3),
        ("1", 3): ({"id": "1", "size": "L"}, 4, None),
        ("2", 1): ({"id": "2"}, 5, None),
    }
    audit = dims.changes_audit(routed).collect()
    assert [tuple(r)[1:] for r in audit] == [("dim_sku", 2, 2, 1, 1)]


def test_open_versions_are_the_current_rows(spark):
    base = data_dir("sf0.01")
    versions = jobs.dim_history(spark, base).collect()
    current = {(r["dim_table"], r["pk"]): r["attrs"] for r in jobs.dim_upsert(spark, base).collect()}
    assert {(r["dim_table"], r["pk"]): r["attrs"] for r in versions if r["to_msg"] is None} == current
    assert max(r["version"] for r in versions) > 1
