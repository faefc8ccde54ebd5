"""Behaviour-log cleaning: parse, validate, split, and new-visitor flag repair.

Input is de-duplicated messages (``sources.messages.distinct_messages``).  A
payload is usable when it is a JSON object with an object ``common`` and an
integer ``ts``.  Usable events are either starts (a ``start`` object with at
least one key) or pages (everything else, displays included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.config import DEFAULT_CLOCK, Clock
from shoptide.functions import json as J
from shoptide.functions.time import business_day
from shoptide.sources.messages import distinct_messages, with_columns_once, with_parsed

COMMON_FIELDS = ("ar", "ch", "vc", "uid")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type")


def log_messages(raw: DataFrame) -> DataFrame:
    """Distinct log messages with their payload parsed once (variant ``v``)."""
    return distinct_messages(raw, {"v": J.parse})


def classify_logs(messages: DataFrame) -> DataFrame:
    """Parse each message and tag it with ``reason`` (null when usable) and ``kind``.

    Adds a variant column ``v`` for later field access, plus ``ts``, ``mid`` and
    the raw ``is_new`` claim.  ``kind`` is 'start', 'page' or 'reject'.
    """
    df = messages if "v" in messages.columns else with_parsed(messages, {"v": J.parse})
    v = F.col("v")
    fields = with_columns_once(
        df,
        {
            "_object": F.coalesce(J.is_object_text(F.col("payload"), v), F.lit(False)),
            "_common": J.is_object(v, "$.common"),
            "_start": J.key_count(v, "$.start") > 0,
            "_ts": J.strict_int(v, "$.ts"),
            "_mid": J.text(v, "$.common.mid"),
            "_is_new": J.text(v, "$.common.is_new"),
        },
    )
    reason = (
        F.when(~F.col("_object"), F.lit("unparsable"))
        .when(~F.col("_common"), F.lit("no_common"))
        .when(F.col("_ts").isNull(), F.lit("no_ts"))
    )
    kind = F.when(reason.isNotNull(), F.lit("reject")).when(F.col("_start"), F.lit("start")).otherwise(F.lit("page"))
    return fields.select(
        *df.columns,
        reason.alias("reason"),
        kind.alias("kind"),
        *[F.when(reason.isNull(), F.col(f"_{name}")).alias(name) for name in ("ts", "mid")],
        F.when(reason.isNull(), F.col("_is_new")).alias("is_new_claim"),
    )


def valid_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def claim_minutes(events: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The minutes in which each device sends events claiming ``is_new = '1'``, with their business day.

    Equal rows collapse before the shuffle, so a device sending a large share
    of all events is no hot spot.
    """
    claims = events.filter(F.col("mid").isNotNull() & (F.col("is_new_claim") == "1"))
    return claims.select("mid", _minute().alias("minute"), business_day(F.col("ts"), clock).alias("day")).distinct()


def first_new_days(events: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Each device's first business day with a claim of ``is_new = '1'``; works on streams too."""
    claims = events.filter(F.col("mid").isNotNull() & (F.col("is_new_claim") == "1"))
    return claims.groupBy("mid").agg(F.min(business_day(F.col("ts"), clock)).alias("first_new_day"))


def first_day_minutes(events: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The claim minutes (``mid, minute``) on each device's first claimed day, where its claims are right."""
    first = F.min("day").over(Window.partitionBy("mid"))
    return claim_minutes(events, clock).withColumn("_first", first).filter("day = _first").select("mid", "minute")


def _minute() -> F.Column:
    return F.floor(F.col("ts") / F.lit(60_000))


def new_flag_summary(events: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Per device: first claimed day, number of claims, and claims repaired to '0'."""
    claims = events.filter(F.col("mid").isNotNull() & (F.col("is_new_claim") == "1")).select(
        "mid", business_day(F.col("ts"), clock).alias("day")
    )
    per_day = claims.groupBy("mid", "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("mid").agg(
        F.min("day").alias("first_new_day"),
        F.sum("n").cast("bigint").alias("claims"),
        (F.sum("n") - F.min_by("n", "day")).cast("bigint").alias("repaired"),
    )


def repair_new_flag(events: DataFrame, right_minutes: DataFrame) -> DataFrame:
    """Add ``is_new``: the claim, with '1' replaced by '0' on all days but the device's first claimed day.

    ``right_minutes`` comes from ``first_day_minutes`` over all usable events
    (starts and pages).  The join is on device and minute, so a busy device
    spreads over many tasks.  Events that have nothing to repair (no device, or
    no claim of '1') join nothing and spread by message id.
    """
    claims = F.col("mid").isNotNull() & (F.col("is_new_claim") == "1")
    keyed = events.withColumn("_minute", F.when(claims, _minute()).otherwise(-1 - F.col("msg_id")))
    right = right_minutes.select("mid", F.col("minute").alias("_minute"), F.lit(True).alias("_right"))
    repaired = F.when(claims & F.col("_right").isNull(), F.lit("0")).otherwise(F.col("is_new_claim"))
    return keyed.join(right, on=["mid", "_minute"], how="left").withColumn("is_new", repaired).drop("_minute", "_right")


def repaired_events(messages: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Usable events with the repaired ``is_new`` (variant ``v`` kept for field access)."""
    events = valid_events(classify_logs(messages))
    return repair_new_flag(events, first_day_minutes(events, clock))


def log_split(messages: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Every kept message with its route: start, page or reject, and the repaired flag."""
    classified = classify_logs(messages)
    routes = classified.select("msg_id", "kind", "mid", "ts", "is_new_claim")
    return repair_new_flag(routes, first_day_minutes(valid_events(classified), clock)).select(
        "msg_id", "kind", "mid", "ts", "is_new"
    )


def log_rejects(messages: DataFrame) -> DataFrame:
    """Unusable messages with the first failing check as ``reason``."""
    return (
        classify_logs(messages)
        .filter(F.col("reason").isNotNull())
        .select("msg_id", "msg_time", "payload", "reason")
    )


def _flag(events: DataFrame) -> str:
    return "is_new" if "is_new" in events.columns else "is_new_claim"


def event_fields(events: DataFrame) -> DataFrame:
    """Usable events with every typed field of starts and pages (text kept exactly), without their payload.

    The flag is the repaired ``is_new`` where ``events`` has it, else the claim
    as sent in ``is_new_claim``, for ``repair_new_flag`` to work on later.
    """
    v = F.col("v")
    common = J.record(v, "$.common", ", ".join(f"{name}: string" for name in COMMON_FIELDS))
    page = J.record(v, "$.page", ", ".join(f"{name}: string" for name in PAGE_FIELDS) + ", during_time: variant")
    return events.select(
        "msg_id",
        "kind",
        "mid",
        *[common[name].alias(name) for name in COMMON_FIELDS],
        _flag(events),
        *[page[name].alias(name) for name in PAGE_FIELDS],
        J.strict_int(page["during_time"], "$").alias("during_time"),
        J.strict_text(v, "$.start.entry").alias("entry"),
        J.strict_int(v, "$.start.loading_time").alias("loading_time"),
        "ts",
    )


def starts_of(fields: DataFrame) -> DataFrame:
    """The start events among ``event_fields``."""
    return fields.filter(F.col("kind") == "start").select("msg_id", "mid", *COMMON_FIELDS, _flag(fields), "entry", "loading_time", "ts")


def pages_of(fields: DataFrame) -> DataFrame:
    """The page events among ``event_fields``."""
    return fields.filter(F.col("kind") == "page").select("msg_id", "mid", *COMMON_FIELDS, _flag(fields), *PAGE_FIELDS, "during_time", "ts")


def start_log(events: DataFrame) -> DataFrame:
    """Typed start events, with the new-visitor flag as ``event_fields`` has it."""
    return starts_of(event_fields(events))


def page_columns(events: DataFrame) -> DataFrame:
    """Typed page events: common fields, page fields and ts, with the new-visitor flag as ``event_fields`` has it."""
    return pages_of(event_fields(events))


def display_log(events: DataFrame) -> DataFrame:
    """One row per display element of a page event, with its 1-based position."""
    pages = events.filter(F.col("kind") == "page").select(
        "msg_id",
        J.text(F.col("v"), "$.page.page_id").alias("page_id"),
        J.array(F.col("v"), "$.displays").alias("displays"),
    )
    d = F.col("d")
    return pages.select("msg_id", "page_id", F.posexplode("displays").alias("i", "d")).select(
        "msg_id",
        (F.col("i") + 1).cast("int").alias("idx"),
        "page_id",
        J.text(d, "$.display_type").alias("display_type"),
        J.text(d, "$.item").alias("item"),
        J.text(d, "$.item_type").alias("item_type"),
        J.strict_int_type(d, "$.order", "int").alias("display_order"),
        J.strict_int_type(d, "$.pos_id", "int").alias("pos_id"),
    )


def late_events(events: DataFrame, delay_ms: int = 3_000, chunk_ids: int = 1_000_000) -> DataFrame:
    """Events whose ts is below the arrival-order watermark (largest earlier ts minus delay).

    Arrival order is msg_id order.  The running maximum is computed per block
    of ``chunk_ids`` consecutive msg_ids, and each block starts from the
    maximum of all earlier blocks (one small row per block), so no single task
    has to see the whole topic.
    """
    ev = events.select("msg_id", "mid", "ts").withColumn("_c", F.floor(F.col("msg_id") / F.lit(chunk_ids)))
    block_max = ev.groupBy("_c").agg(F.max("ts").alias("_bmax"))
    prior = block_max.select(
        "_c",
        F.max("_bmax").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    in_block = ev.withColumn(
        "_run",
        F.max("ts").over(Window.partitionBy("_c").orderBy("msg_id").rowsBetween(Window.unboundedPreceding, -1)),
    )
    wm = F.greatest(F.col("_prior"), F.col("_run")) - F.lit(delay_ms)
    return (
        in_block.join(prior, on="_c", how="left")
        .withColumn("watermark", wm)
        .filter(F.col("ts") < F.col("watermark"))
        .select("msg_id", "mid", "ts", "watermark", (F.col("watermark") - F.col("ts")).alias("lag_ms"))
    )
