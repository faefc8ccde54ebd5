"""Product statistics, keywords and daily reports on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoptide.functions.ratios import bounce_rate, pages_per_visit, visit_seconds
from shoptide.operators import keywords, reports, stats


def test_distinct_order_counts_per_window(spark):
    items = spark.createDataFrame(
        [(1_000, 27, "order", 5, 1, Decimal("2.00")), (2_000, 27, "order", 5, 2, Decimal("3.00")),
         (3_000, 28, "order", 6, 1, Decimal("1.00")), (4_000, 28, "click", None, 0, Decimal("0"))],
        "_ms bigint, sku_id bigint, _src string, _oid bigint, order_sku_num bigint, order_amount decimal(16,2)",
    )
    for c in ("display_ct", "click_ct", "favor_ct", "cart_ct", "comment_ct", "good_comment_ct"):
        items = items.withColumn(c, F.when(F.lit(c == "click_ct") & (F.col("_src") == "click"), 1).otherwise(0).cast("bigint"))
    for c in ("payment_amount", "refund_amount"):
        items = items.withColumn(c, F.lit(0).cast("decimal(16,2)"))
    got = {r["sku_id"]: r for r in stats.product_measures(items).collect()}
    assert (got[27]["order_ct"], got[27]["order_sku_num"], got[27]["order_amount"]) == (1, 3, Decimal("5.00"))
    assert (got[28]["order_ct"], got[28]["click_ct"]) == (1, 1)


def test_items_without_an_order_id_count_in_sums_only(spark):
    rows = [(1_000, 1, "order", None, 2, "1.00"), (2_000, 1, "order", None, None, None), (3_000, 1, "order", 7, 1, "2.50"),
            (4_000, 1, "order", 7, 1, "2.50"), (12_000, 1, "order", 7, 4, None), (5_000, 1, "click", None, None, None), (6_000, 2, "cart", None, None, None)]
    items = spark.createDataFrame(
        [(*r[:5], r[5] and Decimal(r[5])) for r in rows], "_ms bigint, sku_id bigint, _src string, _oid bigint, order_sku_num bigint, order_amount decimal(16,2)"
    )
    items = items.withColumn("click_ct", F.when(F.col("_src") == "click", F.lit(1).cast("bigint")))
    got = {(r["_stt"], r["sku_id"]): (r["order_sku_num"], r["order_amount"], r["order_ct"], r["click_ct"], r["paid_order_ct"]) for r in stats.product_measures(items).collect()}
    assert got == {(0, 1): (4, Decimal("6.00"), 1, 1, 0), (10_000, 1): (4, Decimal("0.00"), 1, 0, 0), (0, 2): (0, Decimal("0.00"), 0, 0, 0)}


def test_only_items_of_orders_are_summed_per_order(spark):
    clicks = spark.range(3).selectExpr("id AS _ms", "id AS sku_id", "'click' AS _src", "CAST(NULL AS bigint) AS _oid", "1L AS click_ct")
    placed = spark.range(5).selectExpr("id AS _ms", "id AS sku_id", "'order' AS _src", "id AS _oid", "CAST(NULL AS bigint) AS click_ct")
    plan = stats.product_measures(clicks.union(placed))._jdf.queryExecution().optimizedPlan().toString()
    per_order = plan[plan.rindex("Aggregate") :]
    assert "Range (0, 5" in per_order and "Range (0, 3" not in per_order
    assert plan.count("Range (0, 5") == plan.count("Range (0, 3") == 1


def test_ratios_round_half_up(spark):
    row = spark.range(1).select(
        bounce_rate(F.lit(1), F.lit(8)).alias("br"),
        pages_per_visit(F.lit(9), F.lit(8)).alias("ppv"),
        visit_seconds(F.lit(2899), F.lit(2)).alias("vs"),
    ).first()
    assert (row["br"], row["ppv"], row["vs"]) == (Decimal("12.50"), Decimal("1.13"), Decimal("1.50"))


def test_keywords_split_runs_and_dictionary(spark):
    phrases = spark.createDataFrame(
        [(1, "Acme X1 (B77) 256GB 红色手机"), (2, "ＡＢＣ  abc"), (3, ""), (4, None)], "msg_id bigint, fullword string"
    )
    toks = keywords.extract_keywords(phrases, "fullword")
    got = [(r["msg_id"], r["pos"], r["keyword"]) for r in toks.orderBy("msg_id", "pos").collect()]
    assert got == [(1, 1, "acme"), (1, 2, "x1"), (1, 3, "b77"), (1, 4, "256gb"), (1, 5, "红色手机"), (2, 1, "abc"), (2, 2, "abc")]
    words = spark.createDataFrame([("红色",), ("手机",), ("红",)], "word string")
    cut = keywords.segment_with_dictionary(toks.filter("msg_id = 1"), words, 2)
    assert [r["keyword"] for r in cut.orderBy("pos").collect()] == ["acme", "x1", "b77", "256gb", "红色", "手机"]


def test_product_keywords_and_top_by_raw_count(spark):
    ps = spark.createDataFrame(
        [("2021-06-01 10:00:00", "2021-06-01 10:00:10", 1, "red widget", 3, 0, 1)],
        "stt string, edt string, ts bigint, spu_name string, click_ct bigint, cart_ct bigint, order_ct bigint",
    )
    rows = keywords.keyword_product_stats(ps).collect()
    assert sorted((r["keyword"], r["source"], r["ct"]) for r in rows) == [
        ("red", "CLICK", 3), ("red", "ORDER", 1), ("widget", "CLICK", 3), ("widget", "ORDER", 1)]
    kw = spark.createDataFrame(
        [("a", 2, "SEARCH", "2021-06-01 10:00:00"), ("b", 5, "CLICK", "2021-06-01 10:00:00")],
        "keyword string, ct bigint, source string, stt string",
    )
    top = keywords.top_keywords(kw, limit=1).collect()
    assert [(r["keyword"], r["ct"], r["score"]) for r in top] == [("b", 5, 5)]


def test_hourly_series_fills_24_hours(spark):
    vs = spark.createDataFrame(
        [("2021-06-01 09:00:00", "1", 2, 5, 1), ("2021-06-01 09:30:00", "0", 1, 1, 0)],
        "stt string, is_new string, uv_ct bigint, pv_ct bigint, uj_ct bigint",
    )
    rows = reports.hourly_series(vs).orderBy("hr").collect()
    assert len(rows) == 24 and sum(1 for r in rows if r["uv"] == 0 and r["pv"] == 0) == 23
    nine = [r for r in rows if r["hr"] == "09"][0]
    assert (nine["uv"], nine["pv"], nine["new_uv"]) == (3, 6, 2)


def test_gmv_fills_gaps_and_scorecard_classes(spark):
    ps = spark.createDataFrame(
        [("2021-06-01 10:00:00", Decimal("5.00")), ("2021-06-03 10:00:00", Decimal("1.50"))],
        "stt string, order_amount decimal(16,2)",
    )
    assert [(str(r["day"]), r["gmv"]) for r in reports.gmv(ps).orderBy("day").collect()] == [
        ("2021-06-01", Decimal("5.00")), ("2021-06-02", Decimal("0.00")), ("2021-06-03", Decimal("1.50"))]
    vs = spark.createDataFrame(
        [("2021-06-01 10:00:00", "1", 1, 9, 8, 1, 2899), ("2021-06-01 10:00:00", None, 0, 1, 0, 0, 0)],
        "stt string, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint",
    )
    card = {r["metric"]: (r["new"], r["old"]) for r in reports.visitor_scorecard(vs).collect()}
    assert card["bounce_rate"] == (Decimal("12.50"), Decimal("0.00"))
    assert card["page_views"] == (Decimal("9.00"), Decimal("1.00"))
    assert card["visit_seconds"] == (Decimal("0.40"), Decimal("0.00"))
