"""Visits, daily visitors, bounces and windowed traffic statistics.

Visits are opened by pages without a previous page (the client tells us; no
time gap is involved).  Daily visitors are the first visit-opening page of a
device per business day.  A bounce is a visit-opening page that no other page
of the device follows within a timeout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import BOUNCE_TIMEOUT_MS, DEFAULT_CLOCK, STATS_WINDOW_MS, Clock
from shoptide.functions.time import business_day, ms_to_text, window_start

STAT_KEYS = ("vc", "ch", "ar", "is_new")

# Events of one device are cut into buckets of this size before ordering them,
# so a device that sends a large share of the traffic spreads over many tasks
# (a week of one device is about 10,000 one-minute buckets).  Any size gives
# exact results; smaller buckets mean smaller tasks and a longer, but still
# per-device small, bucket link table.
DEFAULT_BUCKET_MS = 60_000


def device_pages(pages: DataFrame) -> DataFrame:
    """Page events that belong to a device (null ``mid`` is ignored by traffic jobs)."""
    return pages.filter(F.col("mid").isNotNull())


def is_entry() -> F.Column:
    """A page opens a visit when its previous page is absent, null or exactly ''."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == F.lit("")


def visit_entries(pages: DataFrame) -> DataFrame:
    return pages.filter(is_entry())


def unique_visits(pages: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """First visit-opening page per device and business day, by (ts, msg_id).

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so each map task ships at most one row per device and day.
    """
    entries = visit_entries(device_pages(pages)).withColumn("visit_date", business_day(F.col("ts"), clock))
    w = Window.partitionBy("mid", "visit_date").orderBy("ts", "msg_id")
    return entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_next_page(
    pages: DataFrame, value: F.Column, earliest: F.Column, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Add ``next``: ``value`` of the device's next page after this one in (ts, msg_id) order.

    Pages are ordered inside (device, time bucket) partitions; the last page of
    a bucket takes the first value of the device's next non-empty bucket, found
    from one small row per bucket (``earliest`` is the aggregate that gives a
    bucket's first value).  No device's whole history has to fit in one task.
    """
    df = pages.withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    within = df.withColumn("_nxt", F.lead(value).over(Window.partitionBy("mid", "_b").orderBy("ts", "msg_id")))
    firsts = df.groupBy("mid", "_b").agg(earliest.alias("_first"))
    following = firsts.select(
        "mid", "_b", F.lead("_first").over(Window.partitionBy("mid").orderBy("_b")).alias("_next_bucket")
    )
    return (
        within.join(following, on=["mid", "_b"], how="left")
        .withColumn("next", F.coalesce("_nxt", "_next_bucket"))
        .drop("_b", "_nxt", "_next_bucket")
    )


def with_next_page_ts(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``next_ts``: when the device's next page was opened; exact for any timeout."""
    return with_next_page(pages, F.col("ts"), F.min("ts"), bucket_ms).withColumnRenamed("next", "next_ts")


def is_bounce(timeout_ms: int) -> F.Column:
    """No follower within the timeout: the next page is absent or at least ``timeout_ms`` later."""
    return F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("ts") + F.lit(timeout_ms))


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Visit-opening pages of a device not followed by another page in under ``timeout_ms``."""
    ordered = with_next_page_ts(device_pages(pages), bucket_ms)
    return ordered.filter(is_entry() & is_bounce(timeout_ms)).drop("next_ts")


def bounce_sweep(
    pages: DataFrame,
    timeouts_ms: Sequence[int],
    clock: Clock = DEFAULT_CLOCK,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Daily entries and bounces for several timeouts, from one ordering pass."""
    ordered = with_next_page_ts(device_pages(pages), bucket_ms).filter(is_entry())
    aggs = [F.count(F.lit(1)).alias("entries")] + [
        F.sum(F.when(is_bounce(t), 1).otherwise(0)).cast("bigint").alias(f"b{i}") for i, t in enumerate(timeouts_ms)
    ]
    daily = ordered.groupBy(business_day(F.col("ts"), clock).alias("day")).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(int(t)).cast("bigint").alias("timeout_ms"), F.col(f"b{i}").alias("bounces")) for i, t in enumerate(timeouts_ms)]
    )
    return daily.select("day", "entries", F.inline(pairs)).select(
        "day", "timeout_ms", F.col("entries").cast("bigint").alias("entries"), "bounces"
    )


def visitor_measures(pages: DataFrame, visits: DataFrame, jumps: DataFrame) -> DataFrame:
    """Union of the four measure streams, each at its own ts and keys.

    A page gives ``pv_ct=1`` and its duration (null as 0) and, when it opens a
    visit, ``sv_ct=1``; a daily visitor ``uv_ct=1``; a bounce ``uj_ct=1``.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    keys = [F.col(k) for k in STAT_KEYS]
    pv = device_pages(pages).select(
        "ts", *keys,
        zero.alias("uv_ct"), one.alias("pv_ct"),
        F.when(is_entry(), one).otherwise(zero).alias("sv_ct"),
        zero.alias("uj_ct"),
        F.coalesce(F.col("during_time"), zero).alias("dur_sum"),
    )
    uv = visits.select("ts", *keys, one.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"), zero.alias("uj_ct"), zero.alias("dur_sum"))
    uj = jumps.select("ts", *keys, zero.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"), one.alias("uj_ct"), zero.alias("dur_sum"))
    return pv.unionByName(uv).unionByName(uj)


def with_window_labels(df: DataFrame, clock: Clock = DEFAULT_CLOCK, emitted_at: F.Column | None = None) -> DataFrame:
    """Window bounds ``_stt``/``_edt`` (epoch ms) as business text, plus emission time ``ts``."""
    ts = emitted_at if emitted_at is not None else F.unix_millis(F.current_timestamp())
    return (
        df.withColumn("stt", ms_to_text(F.col("_stt"), clock))
        .withColumn("edt", ms_to_text(F.col("_edt"), clock))
        .withColumn("ts", ts.cast("bigint"))
    )


def visitor_stats(
    measures: DataFrame,
    window_ms: int = STATS_WINDOW_MS,
    clock: Clock = DEFAULT_CLOCK,
    align_to_zone: bool = False,
    emitted_at: F.Column | None = None,
) -> DataFrame:
    """Tumbling-window totals by app version, channel, area and new flag (null keys group)."""
    start = window_start(F.col("ts"), window_ms, clock if align_to_zone else None)
    grouped = measures.groupBy(start.alias("_stt"), *STAT_KEYS).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")]
    )
    labelled = with_window_labels(grouped.withColumn("_edt", F.col("_stt") + F.lit(window_ms)), clock, emitted_at)
    return labelled.select("stt", "edt", *STAT_KEYS, "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts")


def approx_daily_visitors(pages: DataFrame, clock: Clock = DEFAULT_CLOCK, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct devices per business day and channel.

    ``rsd=0.005`` keeps the estimate well inside 2% relative error; the sketch
    buffer is fixed-size, so the aggregate never holds device ids.
    """
    return device_pages(pages).groupBy(business_day(F.col("ts"), clock).alias("day"), "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("uv_est")
    )
