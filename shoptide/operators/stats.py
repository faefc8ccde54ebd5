"""Windowed product and province statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.config import DEFAULT_CLOCK, GOOD_APPRAISE, STATS_WINDOW_MS, Clock
from shoptide.functions import json as J
from shoptide.functions.time import text_to_ms, window_start
from shoptide.operators.traffic import with_window_labels

PRODUCT_COUNTS = (
    "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct",
)
PRODUCT_AMOUNTS = ("order_amount", "payment_amount", "refund_amount")
#: Sources of items whose orders are counted.
ORDER_SOURCES = ("order", "payment", "refund")
PRODUCT_COLUMNS = (
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
    "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
    "comment_ct", "good_comment_ct", "ts",
)


def province_stats(
    wide: DataFrame, window_ms: int = STATS_WINDOW_MS, clock: Clock = DEFAULT_CLOCK, emitted_at: F.Column | None = None
) -> DataFrame:
    """Per window and province: distinct orders and summed line amounts."""
    ms = text_to_ms(F.col("create_time"), clock)
    items = wide.withColumn("_ms", ms).filter(F.col("_ms").isNotNull())
    grouped = items.groupBy(window_start(F.col("_ms"), window_ms).alias("_stt"), "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.max("province_area_code").alias("area_code"),
        F.max("province_iso_code").alias("iso_code"),
        F.max("province_3166_2_code").alias("iso_3166_2"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(16,2)").alias("order_amount"),
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
    )
    labelled = with_window_labels(grouped.withColumn("_edt", F.col("_stt") + F.lit(window_ms)), clock, emitted_at)
    return labelled.select(
        "stt", "edt", "province_id", "province_name", "area_code", "iso_code", "iso_3166_2",
        "order_amount", "order_count", "ts",
    )


def _item(ms: F.Column, sku: F.Column, src: str, oid: F.Column | None = None, **measures: F.Column) -> list:
    """Columns of one item source: time, SKU, source, order id and only its own measures."""
    cols = [ms.alias("_ms"), sku.alias("sku_id"), F.lit(src).alias("_src"),
            (oid if oid is not None else F.lit(None)).cast("bigint").alias("_oid")]
    for name, value in measures.items():
        cols.append(value.cast("decimal(16,2)" if name in PRODUCT_AMOUNTS else "bigint").alias(name))
    return cols


def product_views(events: DataFrame, time: str) -> DataFrame:
    """Clicks and impressions of usable log events (variant ``v``, ``kind``): their ``time`` column, ``_click`` and ``_sku``.

    Clicks are good_detail pages and impressions are displays of type sku_id. Works on streams too.
    """
    v = F.col("v")
    pages = events.filter(F.col("kind") == "page")
    # One pass over the pages: the page itself counts as the element without a display.
    page = F.array(F.lit(None).cast("variant"))
    seen = pages.select(
        time,
        F.when(J.text(v, "$.page.page_id") == "good_detail", J.text(v, "$.page.item")).alias("_clicked"),
        F.posexplode(F.concat(page, F.coalesce(J.array(v, "$.displays"), F.array().cast("array<variant>")))).alias("_i", "d"),
    )
    click = F.col("_i") == 0
    shown = F.when(J.text(F.col("d"), "$.item_type") == "sku_id", J.text(F.col("d"), "$.item"))
    return seen.select(time, click.alias("_click"), F.when(click, F.col("_clicked")).otherwise(shown).try_cast("bigint").alias("_sku"))


def product_items(
    events: DataFrame,
    favors: DataFrame,
    carts: DataFrame,
    comments: DataFrame,
    wide: DataFrame,
    paid: DataFrame,
    refunds: DataFrame,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """All product activity as uniform items ``_ms, sku_id, _src, _oid, measures``.

    ``events`` are usable log events (variant ``v``, ``kind``, ``ts``); clicks
    are good_detail pages and impressions are displays of type sku_id at the
    page's time.  Items without a numeric SKU or a time are dropped.
    """
    one = F.lit(1)
    seen = product_views(events, "ts")
    views = seen.select(
        F.col("ts").alias("_ms"), F.col("_sku").alias("sku_id"),
        F.when(F.col("_click"), "click").otherwise("display").alias("_src"), F.lit(None).cast("bigint").alias("_oid"),
        F.when(F.col("_click"), one).cast("bigint").alias("click_ct"),
        F.when(~F.col("_click"), one).cast("bigint").alias("display_ct"),
    )
    fav = favors.select(*_item(text_to_ms(F.col("create_time"), clock), F.col("sku_id"), "favor", favor_ct=one))
    cart = carts.select(*_item(text_to_ms(F.col("create_time"), clock), F.col("sku_id"), "cart", cart_ct=one))
    com = comments.select(
        *_item(
            text_to_ms(F.col("create_time"), clock), F.col("sku_id"), "comment", comment_ct=one,
            good_comment_ct=F.when(F.col("appraise") == GOOD_APPRAISE, 1).otherwise(0),
        )
    )
    orders = wide.select(
        *_item(
            text_to_ms(F.col("create_time"), clock), F.col("sku_id"), "order", F.col("order_id"),
            order_sku_num=F.coalesce(F.col("sku_num"), F.lit(0)),
            order_amount=F.coalesce(F.col("split_total_amount"), F.lit(0)),
        )
    )
    pays = paid.select(
        *_item(
            text_to_ms(F.col("payment_create_time"), clock), F.col("sku_id"), "payment", F.col("order_id"),
            payment_amount=F.coalesce(F.col("split_total_amount"), F.lit(0)),
        )
    )
    refs = refunds.select(
        *_item(
            text_to_ms(F.col("create_time"), clock), F.col("sku_id"), "refund", F.col("order_id"),
            refund_amount=F.coalesce(F.col("refund_amount"), F.lit(0)),
        )
    )
    # Each source carries only its own measures; the others stay null and
    # count as zero after aggregation.
    items = views
    for part in (fav, cart, com, orders, pays, refs):
        items = items.unionByName(part, allowMissingColumns=True)
    return items.filter(F.col("sku_id").isNotNull() & F.col("_ms").isNotNull())


def product_measures(items: DataFrame, window_ms: int = STATS_WINDOW_MS) -> DataFrame:
    """Window totals per SKU with exact distinct order counts, without an Expand.

    Items of orders are first summed per (window, SKU, source, order id), so
    every order appears once per source. These rows and all other items, which
    are most, are then summed and counted per (window, SKU).  Both steps combine
    map-side, so a hot SKU is cheap.
    """
    measures = (*PRODUCT_COUNTS, *PRODUCT_AMOUNTS)
    values = [
        F.col(c) if c in items.columns else F.lit(None).cast("decimal(16,2)" if c in PRODUCT_AMOUNTS else "bigint").alias(c)
        for c in measures
    ]
    rows = items.select(window_start(F.col("_ms"), window_ms).alias("_stt"), "sku_id", "_src", "_oid", *values)
    # Comparisons with single names: the planner then sees which sources a filter leaves out, and reads none twice.
    of_order = reduce(Column.__or__, [F.col("_src") == src for src in ORDER_SOURCES])
    per_order = rows.filter(of_order).groupBy("_stt", "sku_id", "_src", "_oid").agg(*[F.sum(c).alias(c) for c in measures])
    parts = rows.filter(~of_order).unionByName(per_order)

    def distinct_orders(src: str) -> F.Column:
        return F.count(F.when((F.col("_src") == src) & F.col("_oid").isNotNull(), F.lit(1)))

    totals = parts.groupBy("_stt", "sku_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in PRODUCT_COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(16,2)").alias(c) for c in PRODUCT_AMOUNTS],
        distinct_orders("order").cast("bigint").alias("order_ct"),
        distinct_orders("payment").cast("bigint").alias("paid_order_ct"),
        distinct_orders("refund").cast("bigint").alias("refund_order_ct"),
    )
    return totals.withColumn("_edt", F.col("_stt") + F.lit(window_ms))


def product_stats(
    measures: DataFrame, products: DataFrame, clock: Clock = DEFAULT_CLOCK, emitted_at: F.Column | None = None
) -> DataFrame:
    """Attach SKU, SPU, trademark and category attributes after aggregating (misses stay null)."""
    attrs = products.select(
        "sku_id", F.col("dim_sku_name").alias("sku_name"), "sku_price", "spu_id", "spu_name",
        "tm_id", "tm_name", "category3_id", "category3_name",
    )
    joined = measures.join(attrs, on="sku_id", how="left")
    return with_window_labels(joined, clock, emitted_at).select(*PRODUCT_COLUMNS)
