"""Order joins, enrichment and payment matching."""

import datetime as dt

from pyspark.sql import functions as F

from shoptide.operators import cdc, dims, orders


def _orders(spark, rows):
    schema = ", ".join(f"{n} {'bigint' if k == 'long' else 'decimal(16,2)' if k == 'money' else 'string'}" for n, k in cdc.ORDER_INFO)
    return spark.createDataFrame(rows, schema)


def _details(spark, rows):
    schema = ", ".join(f"{n} {'bigint' if k == 'long' else 'decimal(16,2)' if k == 'money' else 'string'}" for n, k in cdc.ORDER_DETAIL)
    return spark.createDataFrame(rows, schema)


def _order(oid, created):
    return (oid, 1, 1, "1001", None, None, None, None, None, None, created, None)


def _detail(did, oid, created, sku=27):
    return (did, oid, sku, "line", None, 1, None, None, None, created)


def test_same_day_and_tolerance_joins(spark):
    o = _orders(spark, [_order(1, "2021-06-01 23:59:58")])
    d = _details(spark, [_detail(10, 1, "2021-06-01 08:00:00"), _detail(11, 1, "2021-06-02 00:00:01"), _detail(12, 2, None)])
    assert [r["detail_id"] for r in orders.order_lines(o, d).collect()] == [10]
    assert [r["detail_id"] for r in orders.order_lines(o, d, tolerance_s=5).collect()] == [11]
    missing = {r["detail_id"]: r["reason"] for r in orders.unjoined_order_lines(o, d).collect()}
    assert missing == {11: "other_day", 12: "no_order"}


def test_payment_window_ends_included(spark):
    o = _orders(spark, [_order(i, "2021-06-01 10:00:00") for i in (1, 2, 3, 4)])
    d = _details(spark, [_detail(10 + i, i, "2021-06-01 10:00:00") for i in (1, 2, 3, 4)])
    empty = spark.createDataFrame([], "id bigint, name string, area_code string, iso_code string, iso_3166_2 string")
    users = spark.createDataFrame([], "id bigint, gender string, birthday date")
    sku = spark.createDataFrame([], "id bigint, sku_name string, price decimal(10,2), spu_id bigint, tm_id bigint, category3_id bigint")
    spu = spark.createDataFrame([], "id bigint, spu_name string")
    tm = spark.createDataFrame([], "id bigint, tm_name string")
    c3 = spark.createDataFrame([], "id bigint, name string")
    wide = orders.order_wide(orders.enrich_lines(orders.order_lines(o, d), empty, users, dims.product_dimension(sku, spu, tm, c3)))
    base = dt.datetime(2021, 6, 1, 10, 0, 0)
    cb = {1: -1, 2: 0, 3: 1800, 4: 1801}
    pay_schema = "msg_id bigint, " + ", ".join(f"{n} {'bigint' if k == 'long' else 'decimal(16,2)' if k == 'money' else 'string'}" for n, k in cdc.PAYMENT_INFO)
    pays = spark.createDataFrame(
        [(100 + i, 50 + i, i, 9, "1102", None, "s", "1602", "2021-06-01 10:00:00", (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")) for i, s in cb.items()]
        + [(200, 60, 5, 9, "1102", None, "s", "1603", "2021-06-01 10:00:00", None)],
        pay_schema,
    )
    joined = sorted(r["order_id"] for r in orders.payment_wide(pays, wide).collect())
    assert joined == [2, 3]
    unmatched = {r["msg_id"]: r["reason"] for r in orders.unmatched_payments(pays, wide).collect()}
    assert unmatched == {101: "out_of_range", 104: "out_of_range", 200: "no_callback"}


def test_age_is_whole_days_over_365(spark):
    o = _orders(spark, [_order(1, "2020-12-27 10:00:00")])
    d = _details(spark, [_detail(10, 1, "2020-12-27 10:00:00")])
    prov = spark.createDataFrame([], "id bigint, name string, area_code string, iso_code string, iso_3166_2 string")
    users = spark.createDataFrame([(1, "F", dt.date(2000, 1, 1))], "id bigint, gender string, birthday date")
    sku = spark.createDataFrame([(27, "dim name", 1.0, 3, 4, 5)], "id bigint, sku_name string, price double, spu_id bigint, tm_id bigint, category3_id bigint")
    spu = spark.createDataFrame([(3, "family")], "id bigint, spu_name string")
    tm = spark.createDataFrame([], "id bigint, tm_name string")
    c3 = spark.createDataFrame([(5, "cat")], "id bigint, name string")
    enriched = orders.enrich_lines(orders.order_lines(o, d), prov, users, dims.product_dimension(sku, spu, tm, c3), F.lit(dt.date(2020, 12, 27)))
    row = orders.order_wide(enriched).collect()[0]
    assert (row["user_age"], row["user_gender"], row["sku_name"], row["spu_name"], row["tm_name"], row["category3_name"]) == (21, "F", "dim name", "family", None, "cat")
    assert (row["create_date"], row["create_hour"]) == ("2020-12-27", "10")
    misses = {r["dimension"]: (r["null_keys"], r["lookups"], r["misses"]) for r in orders.dim_lookup_misses(enriched).collect()}
    assert misses["trademark"] == (0, 1, 1) and misses["province"] == (0, 1, 1) and misses["sku"] == (0, 1, 0)
