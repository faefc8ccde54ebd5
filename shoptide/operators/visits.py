"""Whole visits: their pages, purchase funnels, display clicks and returning devices.

A visit is the page that opens it and every later page of the device up to the
next opening page; no time gap ends it.  Pages of a device are always walked in
(ts, msg_id) order inside small time buckets, and one row per bucket carries the
state from bucket to bucket, so a device with a large share of all pages spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import DEFAULT_CLOCK, Clock
from shoptide.functions import json as J
from shoptide.functions.time import business_day
from shoptide.operators.traffic import DEFAULT_BUCKET_MS, device_pages, is_entry, with_next_page

VISIT_COLUMNS = (
    "visit_id", "mid", "visit_date", "ar", "ch", "vc", "start_ts", "end_ts", "pages", "dur_sum", "landing_page", "exit_page",
)
FUNNEL_STEPS = ("good_detail", "cart", "trade", "payment", "payment_done")


def visit_pages(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Pages of devices with ``visit_id``, the msg_id of the page that opened their visit.

    Pages before a device's first opening page belong to no visit and drop.
    """
    order = F.struct("ts", "msg_id")
    df = device_pages(pages).withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    so_far = Window.partitionBy("mid", "_b").orderBy("ts", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    own = df.withColumn("_own", F.last(F.when(is_entry(), F.col("msg_id")), ignorenulls=True).over(so_far))
    last_opened = df.groupBy("mid", "_b").agg(F.max_by("msg_id", F.when(is_entry(), order)).alias("_last"))
    before = Window.partitionBy("mid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_opened.select("mid", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (
        own.join(carried, on=["mid", "_b"], how="left")
        .withColumn("visit_id", F.coalesce("_own", "_carried"))
        .filter(F.col("visit_id").isNotNull())
        .drop("_b", "_own", "_carried")
    )


def visits(pages: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """One row per visit: opening page's attributes, time span, page count, duration, first and last page."""
    order = F.struct("ts", "msg_id")
    grouped = visit_pages(pages).groupBy("visit_id", "mid").agg(
        # Structs keep a null value of the first or last page.
        F.min_by(F.struct("ar", "ch", "vc", "page_id"), order).alias("_first"),
        F.max_by(F.struct("page_id"), order).alias("_last"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dur_sum"),
    )
    return grouped.select(
        "*", "_first.ar", "_first.ch", "_first.vc", F.col("_first.page_id").alias("landing_page"),
        F.col("_last.page_id").alias("exit_page"), business_day(F.col("start_ts"), clock).alias("visit_date"),
    ).select(*VISIT_COLUMNS)


def purchase_funnel(pages: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Visits per day and channel that show the first n steps' pages in order, for every n from 0.

    Other pages may lie between two steps, and each step needs a page of its
    own.  The earliest page that completes each step is found step by step over
    the visit's opening and step pages.
    """
    opening = F.col("msg_id") == F.col("visit_id")
    rows = visit_pages(pages).filter(opening | F.col("page_id").isin(*steps)).select(
        "visit_id", "page_id", F.struct("ts", "msg_id").alias("_at"), F.when(opening, F.struct("ts", "ch")).alias("_open")
    )
    visit = Window.partitionBy("visit_id")
    for n, step in enumerate(steps, 1):
        hit = F.col("page_id") == F.lit(step)
        if n > 1:
            hit = hit & (F.col("_at") > F.col(f"_s{n - 1}"))
        rows = rows.withColumn(f"_s{n}", F.min(F.when(hit, F.col("_at"))).over(visit))
    reached = rows.filter(F.col("_open").isNotNull())
    counts = [F.count(F.lit(1)).alias("_n0")] + [F.count(f"_s{n}").alias(f"_n{n}") for n in range(1, len(steps) + 1)]
    daily = reached.groupBy(business_day(F.col("_open.ts"), clock).alias("day"), F.col("_open.ch").alias("ch")).agg(*counts)
    levels = [
        F.struct(F.lit(n).alias("step_no"), F.lit(page).cast("string").alias("page_id"), F.col(f"_n{n}").alias("visits"))
        for n, page in enumerate((None, *steps))
    ]
    return daily.select("day", "ch", F.inline(F.array(*levels)))


def display_clicks(events: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Daily SKU displays by kind and position, and how many the device's next page opened.

    ``events`` are usable log events.  A display is clicked when the next page
    of the device is the product page of the displayed item.
    """
    v = F.col("v")
    shown = F.filter(J.array(v, "$.displays"), lambda d: J.text(d, "$.item_type") == "sku_id")
    parts = F.transform(
        shown,
        lambda d: F.struct(
            J.text(d, "$.display_type").alias("display_type"),
            J.strict_int_type(d, "$.pos_id", "int").alias("pos_id"),
            J.text(d, "$.item").alias("item"),
        ),
    )
    pages = events.filter(F.col("kind") == "page").select(
        "msg_id", "mid", "ts", parts.alias("displays"),
        F.when(J.text(v, "$.page.page_id") == "good_detail", J.text(v, "$.page.item")).alias("opened"),
    )
    opened = F.struct("opened")
    followed = with_next_page(pages, opened, F.min_by(opened, F.struct("ts", "msg_id")))
    rows = followed.select(
        business_day(F.col("ts"), clock).alias("day"),
        F.when(F.col("mid").isNotNull(), F.col("next.opened")).alias("_opened"),
        F.inline("displays"),
    )
    clicked = F.count(F.when(F.col("item") == F.col("_opened"), F.lit(1)))
    return (
        rows.groupBy("day", "display_type", "pos_id")
        .agg(F.count(F.lit(1)).alias("displays"), clicked.alias("clicks"))
        .withColumn("click_rate", F.col("clicks") / F.col("displays"))
    )


def retention(pages: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Of the devices first seen on a day, how many open a visit exactly n days later."""
    days = device_pages(pages).filter(is_entry()).select("mid", business_day(F.col("ts"), clock).alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("mid")))
    counts = cohorts.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    # Every device of a cohort has a visit on the cohort day itself.
    size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_day", "day_no", "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("rate")
    )
