"""Daily reports over the statistics tables (dashboard queries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.ratios import bounce_rate, pages_per_visit, visit_seconds

VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def with_day(stats: DataFrame) -> DataFrame:
    """Add ``day``, the date part of the window start text."""
    return stats.withColumn("day", F.to_date(F.substring("stt", 1, 10)))


def with_hour(stats: DataFrame) -> DataFrame:
    return stats.withColumn("hr", F.substring("stt", 12, 2).cast("int"))


def visitors_by_new_flag(visitor_stats: DataFrame) -> DataFrame:
    return with_day(visitor_stats).groupBy("day", "is_new").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in VISITOR_MEASURES]
    )


def visitors_by_hour(visitor_stats: DataFrame) -> DataFrame:
    return with_hour(with_day(visitor_stats)).groupBy("day", "hr").agg(
        F.sum("uv_ct").cast("bigint").alias("uv_ct"),
        F.sum("pv_ct").cast("bigint").alias("pv_ct"),
        F.sum("uj_ct").cast("bigint").alias("uj_ct"),
        F.coalesce(F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct"))), F.lit(0)).cast("bigint").alias("new_uv"),
    )


def pv_total(visitor_stats: DataFrame) -> DataFrame:
    return with_day(visitor_stats).groupBy("day").agg(
        F.sum("pv_ct").cast("bigint").alias("pv_ct"), F.count(F.lit(1)).cast("bigint").alias("stat_rows")
    )


def uv_total(visitor_stats: DataFrame) -> DataFrame:
    return with_day(visitor_stats).groupBy("day").agg(
        F.sum("uv_ct").cast("bigint").alias("uv_ct"), F.count(F.lit(1)).cast("bigint").alias("stat_rows")
    )


def visitor_scorecard(visitor_stats: DataFrame) -> DataFrame:
    """Five metrics per day for new (is_new = '1') and returning visitors (all else)."""
    is_new = F.coalesce(F.col("is_new") == "1", F.lit(False))
    aggs = []
    for cls, cond in (("new", is_new), ("old", ~is_new)):
        for m in VISITOR_MEASURES:
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("bigint").alias(f"{cls}_{m}"))
    daily = with_day(visitor_stats).groupBy("day").agg(*aggs)

    def metrics(cls: str) -> dict:
        uv, pv, sv, uj, dur = (F.col(f"{cls}_{m}") for m in VISITOR_MEASURES)
        usable = (uv != 0) & (sv != 0)
        zero = F.lit(0).cast("decimal(20,2)")
        return {
            "visitors": uv.cast("decimal(20,2)"),
            "page_views": pv.cast("decimal(20,2)"),
            "bounce_rate": F.when(usable, bounce_rate(uj, sv)).otherwise(zero),
            "visit_seconds": F.when(usable, visit_seconds(dur, sv)).otherwise(zero),
            "pages_per_visit": F.when(usable, pages_per_visit(pv, sv)).otherwise(zero),
        }

    new, old = metrics("new"), metrics("old")
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), new[name].cast("decimal(20,2)").alias("new"), old[name].cast("decimal(20,2)").alias("old"))
            for name in ("visitors", "page_views", "bounce_rate", "visit_seconds", "pages_per_visit")
        ]
    )
    return daily.select("day", F.inline(rows))


def hourly_series(visitor_stats: DataFrame) -> DataFrame:
    """Exactly 24 rows per day with statistics: hours '00'..'23', empty hours as zeros."""
    by_hour = visitors_by_hour(visitor_stats)
    days = with_day(visitor_stats).select("day").distinct()
    grid = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr"))
    joined = grid.join(by_hour, on=["day", "hr"], how="left")
    return joined.select(
        "day",
        F.lpad(F.col("hr").cast("string"), 2, "0").alias("hr"),
        F.coalesce(F.col("uv_ct"), F.lit(0)).cast("bigint").alias("uv"),
        F.coalesce(F.col("pv_ct"), F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce(F.col("new_uv"), F.lit(0)).cast("bigint").alias("new_uv"),
    )


def gmv(product_stats: DataFrame) -> DataFrame:
    """Daily sum of order amounts over every day from the first to the last with statistics."""
    daily = with_day(product_stats).groupBy("day").agg(F.sum("order_amount").alias("gmv"))
    # Each day also stands for the empty days up to the next one, so the totals are read once.
    following = F.lead("day").over(Window.orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    days = daily.filter(F.col("day").isNotNull()).withColumn("_until", until)
    return days.select(F.explode(F.sequence("day", "_until")).alias("_d"), "day", "gmv").select(
        F.col("_d").alias("day"),
        F.when(F.col("_d") == F.col("day"), F.coalesce("gmv", F.lit(0))).otherwise(0).cast("decimal(20,2)").alias("gmv"),
    )


def province_amounts(province_stats: DataFrame) -> DataFrame:
    return with_day(province_stats).groupBy("day", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.sum("order_amount").cast("decimal(20,2)").alias("order_amount"),
    )


def top_products(product_stats: DataFrame, id_col: str, name_col: str, limit: int) -> DataFrame:
    """Daily top groups by order amount (positive only), ties by id with nulls last.

    ``row_number() <= limit`` is planned with a partial group limit before the
    day shuffle, so only ``limit`` rows per day and map task move.
    """
    daily = with_day(product_stats).groupBy("day", id_col, name_col).agg(
        F.sum("order_amount").cast("decimal(20,2)").alias("order_amount"),
        F.sum("order_ct").cast("bigint").alias("order_ct"),
    )
    w = Window.partitionBy("day").orderBy(F.col("order_amount").desc(), F.col(id_col).asc_nulls_last(), F.col(name_col).asc_nulls_last())
    return (
        daily.filter(F.col("order_amount") > 0)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
        .select("day", "rank", id_col, name_col, "order_amount", "order_ct")
    )


def order_status_day(current_orders: DataFrame) -> DataFrame:
    """Per order day (date of create_time) and current status: orders and their total amount."""
    return current_orders.groupBy(
        F.to_date(F.substring("create_time", 1, 10)).alias("day"), "order_status"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
    )
