"""SQL registration, JDBC round trip, dimension provisioning and wide-order fill."""

import os
from compare import diff
from shoptide.operators import  orders


def test_fill_order_wide_leaves_split_amounts(spark):
    left = spark.createDataFrame(
        [(1, None, None, 5.0), (2, "1001", 7, None)], "detail_id bigint, order_status string, sku_num bigint, split_total_amount double"
    )
    right = spark.createDataFrame(
        [(1, "1002", 3, 9.0), (1, "1002", 4, 9.0), (2, "1003", 8, 9.0)], "detail_id bigint, order_status string, sku_num bigint, split_total_amount double"
    )
    got = {r["detail_id"]: (r["order_status"], r["sku_num"], r["split_total_amount"]) for r in orders.fill_order_wide(left, right).collect()}
    assert got == {1: ("1002", 3, 5.0), 2: ("1001", 7, None)}
