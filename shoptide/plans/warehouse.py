"""Layered batch build of the whole warehouse.

``build_layers`` writes every layer as Parquet under ``out_dir`` and reads
each one back before the next layer uses it.  Reading written tables cuts
the lineage (a lost executor recomputes from the last written layer, not
from the raw topics) and makes the build restartable: a layer whose write
job committed is reused instead of rebuilt.  Layers lie in a folder named for
the input files, so new or changed input gives a new build.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import BOUNCE_TIMEOUT_MS, HOUR_MS
from shoptide.operators import cdc, keywords, logs, orders, reports, stats, traffic
from shoptide.plans.inputs import SNAPSHOT_TABLES, Inputs
from shoptide.sources import sinks
from shoptide.sources.messages import distinct_msg_ids
from shoptide.functions.time import timestamp_to_text


class Layers:
    def __init__(self, spark: SparkSession, out_dir: str, partition_by_day: bool = True):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.partition_by_day = partition_by_day
        self.built: list[str] = []
        self.reused: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def committed(self, name: str) -> bool:
        # Spark's commit protocol publishes data files only when the write job
        # commits, so a readable dataset means the layer was completed.
        return sinks.path_exists(self.spark, self.path(name))

    def layer(self, name: str, build: Callable[[], DataFrame], partition: str | None = None) -> DataFrame:
        """Write ``build()`` to ``name`` unless already committed; return the stored table."""
        if self.committed(name):
            self.reused.append(name)
        else:
            w = build().write.mode("overwrite")
            if partition:
                w = w.partitionBy(partition)
            w.parquet(self.path(name))
            self.built.append(name)
        return self.spark.read.parquet(self.path(name))


def _with_dt(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", F.substring("stt", 1, 10))


def input_id(inputs: Inputs) -> str:
    """A short name for the input's state, from the path, size and change time of every file."""
    tables = ("app_log", "db_changes", "table_process", *SNAPSHOT_TABLES)
    files = None
    for name in tables:
        part = inputs.wh.table(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = part if files is None else files.unionByName(part)
    state = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)")).cast("string")).first()[0]
    return hashlib.sha256((state or "").encode()).hexdigest()[:16]


def build_layers(spark: SparkSession, base_dir: str, out_dir: str) -> Layers:
    """Build raw archive, detail, dimension, derived, statistics and report layers."""
    inp = Inputs(spark, base_dir)
    L = Layers(spark, f"{out_dir.rstrip('/')}/build={input_id(inp)}")
    clock = inp.clock

    # Raw archive of the behaviour log, by arrival day.
    L.layer(
        "ods/app_log",
        lambda: distinct_msg_ids(inp.wh.app_log()).select(
            "msg_id", F.substring(timestamp_to_text(F.col("msg_time"), clock), 1, 10).alias("dt"), "payload"
        ),
        "dt",
    )

    # Detail layer.
    pages = L.layer("dwd/page_log", lambda: inp.pages)
    L.layer("dwd/start_log", lambda: inp.starts)
    L.layer("dwd/display_log", lambda: logs.display_log(inp.log_events))
    L.layer("dwd/log_rejects", lambda: logs.log_rejects(inp.log_messages))
    L.layer("dwd/change_rejects", lambda: cdc.change_rejects(inp.change_messages))
    L.layer("dwd/routed_facts", lambda: sinks.fact_rows(inp.routed), "sink_table")
    order_info = L.layer("dwd/order_info", lambda: inp.orders)
    order_detail = L.layer("dwd/order_detail", lambda: inp.details)
    payment_info = L.layer("dwd/payment_info", lambda: inp.payments)
    favors = L.layer("dwd/favor_info", lambda: inp.favors)
    carts = L.layer("dwd/cart_info", lambda: inp.carts)
    refunds = L.layer("dwd/order_refund_info", lambda: inp.refunds)
    comments = L.layer("dwd/comment_info", lambda: inp.comments)

    # Dimensions: complete current snapshot of every dimension table.
    L.layer("dim/current", lambda: inp.dim_rows(), "dim_table")

    # Derived detail, from the stored detail tables.
    visits = L.layer("dwm/unique_visit", lambda: traffic.unique_visits(pages, clock))
    jumps = L.layer("dwm/user_jump_detail", lambda: traffic.bounces(pages, BOUNCE_TIMEOUT_MS))
    wide = L.layer(
        "dwm/order_wide",
        lambda: orders.order_wide(
            orders.enrich_lines(
                orders.order_lines(order_info, order_detail, clock=clock),
                inp.wh.table("base_province"), inp.wh.table("user_info"), inp.products,
            )
        ),
    )
    paid = L.layer("dwm/payment_wide", lambda: orders.payment_wide(payment_info, wide, clock=clock))

    L.layer("dwm/order_wide_messages", lambda: sinks.json_messages(wide))
    L.layer("dwm/payment_wide_messages", lambda: sinks.json_messages(paid))

    # Statistics, partitioned by the day of the window start.
    measures = traffic.visitor_measures(pages, visits, jumps)
    vstats = L.layer("dws/visitor_stats", lambda: _with_dt(traffic.visitor_stats(measures, clock=clock)), "dt")
    L.layer("dws/visitor_stats_hourly", lambda: _with_dt(traffic.visitor_stats(measures, HOUR_MS, clock, True)), "dt")
    pstats = L.layer("dws/province_stats", lambda: _with_dt(stats.province_stats(wide, clock=clock)), "dt")
    items = stats.product_items(inp.log_events, favors, carts, comments, wide, paid, refunds, clock)
    prod = L.layer(
        "dws/product_stats",
        lambda: _with_dt(stats.product_stats(stats.product_measures(items), inp.products, clock)),
        "dt",
    )
    search = keywords.keyword_search_stats(keywords.search_phrases(inp.log_events), clock=clock)
    names = keywords.name_keywords(inp.products)
    kstats = L.layer(
        "dws/keyword_stats",
        lambda: _with_dt(search.unionByName(keywords.keyword_product_stats(prod.drop("dt"), names))),
        "dt",
    )

    # Reports over the stored statistics.
    vstats, pstats, prod, kstats = (t.drop("dt") for t in (vstats, pstats, prod, kstats))
    L.layer("ads/gmv_day", lambda: reports.gmv(prod))
    L.layer("ads/province_amounts_day", lambda: reports.province_amounts(pstats))
    L.layer("ads/top_spu_day", lambda: reports.top_products(prod, "spu_id", "spu_name", 10))
    L.layer("ads/top_category_day", lambda: reports.top_products(prod, "category3_id", "category3_name", 4))
    L.layer("ads/top_trademark_day", lambda: reports.top_products(prod, "tm_id", "tm_name", 20))
    L.layer("ads/top_keywords_day", lambda: keywords.top_keywords(kstats, 20))
    L.layer("ads/visitors_by_new_flag", lambda: reports.visitors_by_new_flag(vstats))
    L.layer("ads/visitors_by_hour", lambda: reports.visitors_by_hour(vstats))
    L.layer("ads/visitor_scorecard", lambda: reports.visitor_scorecard(vstats))
    L.layer("ads/hourly_series", lambda: reports.hourly_series(vstats))
    return L
