"""Running forms of the warehouse jobs.

Each ``*_query`` function starts one checkpointed streaming query and
returns it; each ``*_live`` function replays a warehouse folder's topics
through those queries (``availableNow``) and returns what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.config import (
    DEFAULT_CLOCK,
    GOOD_APPRAISE,
    PAYMENT_WINDOW_S,
    STATS_WINDOW_MS,
    TRAFFIC_WATERMARK,
    Clock,
)
from shoptide.functions import json as J
from shoptide.functions.time import business_day, ms_to_text, text_to_ms, timestamp_to_text, window_start
from shoptide.operators import cdc, dims, logs, orders, stats, traffic
from shoptide.plans.inputs import Inputs
from shoptide.sources import sinks
from shoptide.sources.stored import StoredTable
from shoptide.sources.tables import Warehouse
from shoptide.streaming.topics import declare_result, land_chunks, land_topic, read_result, read_topic, run_folder, start_query


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None, mode: str = "append"):
    w = df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    declare_result(df.sparkSession, path, df.schema)
    return w


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# Raw log archive -------------------------------------------------------------


def log_archive_query(
    spark: SparkSession, topic: str, archive: str, checkpoint: str, clock: Clock = DEFAULT_CLOCK,
    dedupe_delay: str = "2 hours", available_now: bool = True,
) -> StreamingQuery:
    """Archive raw lines unchanged, partitioned by arrival day; copies of a msg_id are kept once.

    Redelivered copies arrive close together, so de-duplication state is kept
    for ``dedupe_delay`` of arrival time.  The file sink and the checkpoint
    make a restarted query continue without loss or repeats.
    """
    raw = read_topic(spark, topic).withWatermark("msg_time", dedupe_delay)
    rows = raw.dropDuplicatesWithinWatermark(["msg_id"]).select(
        "msg_id", F.substring(timestamp_to_text(F.col("msg_time"), clock), 1, 10).alias("dt"), "payload"
    )
    w = _file_sink(rows, archive, checkpoint, "dt")
    return start_query(spark, w, available_now)


# Traffic -------------------------------------------------------------------------


def _stream_log_events(raw: DataFrame, delay: str) -> DataFrame:
    """Usable events of a log stream with event time ``et`` and a watermark of ``delay``.

    Identical payloads (redeliveries and retries) are dropped while the
    watermark still covers them.
    """
    events = logs.valid_events(logs.classify_logs(raw)).withColumn("et", F.timestamp_millis(F.col("ts")))
    return events.withWatermark("et", delay).dropDuplicatesWithinWatermark(["payload"])


def visitor_stats_query(
    spark: SparkSession, topic: str, out: str, checkpoint: str, window_ms: int = STATS_WINDOW_MS,
    delay: str = TRAFFIC_WATERMARK, clock: Clock = DEFAULT_CLOCK, available_now: bool = True,
    bounce_timeout_ms: int = 10_000,
) -> StreamingQuery:
    """Windowed traffic statistics on the log stream, appended when each window closes.

    Page views, visit entries, durations and daily visitors are counted;
    daily visitors are the first entry per device and business day (state
    per device and day, evicted by the watermark).  Events behind the
    watermark are dropped, as a window that has been emitted is final.
    The new-visitor flag is taken as sent; its repair needs the whole device
    history and is done by the batch job.
    """
    events = _stream_log_events(read_topic(spark, topic), delay)
    v = F.col("v")
    pages = events.filter((F.col("kind") == "page") & F.col("mid").isNotNull()).select(
        "et", "mid", "ts",
        J.text(v, "$.common.vc").alias("vc"), J.text(v, "$.common.ch").alias("ch"),
        J.text(v, "$.common.ar").alias("ar"), F.col("is_new_claim").alias("is_new"),
        J.text(v, "$.page.last_page_id").alias("last_page_id"),
        J.strict_int(v, "$.page.during_time").alias("during_time"),
    )
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    keys = ("vc", "ch", "ar", "is_new")
    pv = pages.select(
        "et", *keys, zero.alias("uv_ct"), one.alias("pv_ct"),
        F.when(traffic.is_entry(), one).otherwise(zero).alias("sv_ct"),
        zero.alias("uj_ct"), F.coalesce(F.col("during_time"), zero).alias("dur_sum"),
    )
    day = F.window("et", "1 day", startTime=f"{(24 - clock.offset_ms // 3_600_000) % 24} hours")
    # The day window is the de-duplication's only event-time column, so its
    # state is evicted once the watermark passes the business day's end.
    uv = (
        pages.filter(traffic.is_entry())
        .withColumn("_day", day)
        .drop("et")
        .dropDuplicates(["mid", "_day"])
        .select(
            F.timestamp_millis(F.col("ts")).alias("et"), *keys, one.alias("uv_ct"), zero.alias("pv_ct"),
            zero.alias("sv_ct"), zero.alias("uj_ct"), zero.alias("dur_sum"),
        )
    )
    uj = bounces_stream(
        _stream_pages(read_topic(spark, topic), delay), _stream_pages(read_topic(spark, topic), delay), bounce_timeout_ms
    ).select("et", *keys, zero.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"), one.alias("uj_ct"), zero.alias("dur_sum"))
    measures = pv.unionByName(uv).unionByName(uj)
    size = f"{window_ms // 1000} seconds"
    agg = measures.groupBy(F.window("et", size).alias("w"), *keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")]
    )
    rows = agg.select(
        ms_to_text(F.unix_millis(F.col("w.start")), clock).alias("stt"),
        ms_to_text(F.unix_millis(F.col("w.end")), clock).alias("edt"),
        *keys, "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum",
        F.unix_millis(F.current_timestamp()).alias("ts"),
    )
    stored = sinks.stats_rows(rows, ("stt", "edt", *keys, "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts"))
    w = _file_sink(stored, out, checkpoint, "dt")
    return start_query(spark, w, available_now)


# Change routing -------------------------------------------------------------------


def dimension_store(spark: SparkSession, path: str) -> StoredTable:
    """The dimension tables that live routing keeps up to date."""
    return StoredTable(spark, path, dims.STORED_ROWS, dims.ROW_KEY)


def start_dimensions(inputs: Inputs, store: StoredTable) -> None:
    """Fill the dimension tables with the snapshots."""
    store.merge(dims.snapshot_events(inputs.snapshot_rows()), dims.merge_changes)


def current_dimensions(store: StoredTable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Provinces, users and products as of the newest commit, the same one for all tables."""
    rows = dims.stored_state(store.read())
    provinces = dims.typed(rows, "dim_base_province", id="bigint", name="string", area_code="string", iso_code="string", iso_3166_2="string")
    users = dims.typed(rows, "dim_user_info", id="bigint", gender="string", birthday="date")
    products = dims.product_dimension(
        dims.typed(rows, "dim_sku_info", id="bigint", sku_name="string", price="decimal(16,2)", spu_id="bigint", tm_id="bigint", category3_id="bigint"),
        dims.typed(rows, "dim_spu_info", id="bigint", spu_name="string"),
        dims.typed(rows, "dim_base_trademark", id="bigint", tm_name="string"),
        dims.typed(rows, "dim_base_category3", id="bigint", name="string"),
    )
    return provinces, users, products


def route_batch(batch: DataFrame, batch_id: int, rules_path: str, facts_out: str, store: StoredTable) -> None:
    """Route one micro-batch with the rule table as it is now.

    Facts are written under ``batch_id=<id>`` (a replayed batch replaces its
    own output, so facts land exactly once). Dimension changes are merged into
    the stored tables, which rewrites only the buckets that they touch.
    """
    rules = batch.sparkSession.read.parquet(rules_path)
    msgs = cdc.change_messages(batch)
    routed = cdc.route_changes(cdc.valid_changes(cdc.classify_changes(msgs)), rules)
    routed = routed.persist()
    try:
        (
            sinks.fact_rows(routed)
            .withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .partitionBy("sink_table")
            .parquet(f"{facts_out.rstrip('/')}/batch_id={int(batch_id)}")
        )
        store.merge(dims.routed_dim_events(routed), dims.merge_changes)
    finally:
        routed.unpersist()


def route_query(
    spark: SparkSession, topic: str, rules_path: str, facts_out: str, dims_out: str, checkpoint: str,
    dedupe_delay: str = "2 hours", available_now: bool = True,
) -> StreamingQuery:
    """Route the change stream, re-reading the full rule table before every micro-batch.

    A change that arrives again within ``dedupe_delay`` (a redelivery or a
    producer's retry, in the same or a later batch) is routed once, so it adds
    no fact and takes no dimension value back.
    """
    stream = read_topic(spark, topic).withWatermark("msg_time", dedupe_delay).dropDuplicatesWithinWatermark(["payload"])
    store = dimension_store(spark, dims_out)
    declare_result(spark, facts_out, "msg_id bigint, value string, batch_id int, sink_table string")
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: route_batch(df, bid, rules_path, facts_out, store)
    )
    return start_query(spark, w, available_now, idle_batches=False)


# Live entry points over a warehouse folder ------------------------------------------


def visitor_stats_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the behaviour log through the running visitor-statistics query; returns the appended windows."""
    run = run_folder(spark, "visitor_stats_live")
    logs_topic = land_topic(Warehouse(spark, base_dir).app_log(), f"{run}/app_log")
    _finish(visitor_stats_query(spark, logs_topic, f"{run}/visitor_stats", f"{run}/checkpoints/visitor_stats"))
    return read_result(spark, f"{run}/visitor_stats")


def route_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the change log through live routing; returns the routed facts written per micro-batch."""
    wh = Warehouse(spark, base_dir)
    run = run_folder(spark, "route_live")
    changes_topic = land_topic(wh.db_changes(), f"{run}/db_changes")
    wh.rules().write.mode("overwrite").parquet(f"{run}/rules")
    start_dimensions(Inputs(spark, base_dir), dimension_store(spark, f"{run}/dims"))
    _finish(route_query(spark, changes_topic, f"{run}/rules", f"{run}/facts", f"{run}/dims", f"{run}/checkpoints/route"))
    return read_result(spark, f"{run}/facts")


# Product statistics ---------------------------------------------------------------

# Fact tables whose inserts count as product activity, with the name of each source.
PRODUCT_FACTS = {
    "favor_info": "favor", "cart_info": "cart", "comment_info": "comment", "order_refund_info": "refund", "order_detail": "order",
}


def _change_events(spark: SparkSession, topic: str, delay: str, clock: Clock) -> DataFrame:
    """Changes of a change stream with one event time ``et`` and one watermark; ``fact_stream`` drops their copies.

    The event time is the row's create_time (a payment's callback_time), read
    before the stream splits into fact types, so a sparse fact type cannot
    hold back every window.  All that later filters read passes a generator
    above the watermark, so no filter moves beneath it.
    """
    changes = cdc.classify_changes(read_topic(spark, topic), texts=False)
    cv = F.col("v")
    event_text = F.when(F.col("source_table") == "payment_info", J.text(cv, "$.data.callback_time")).otherwise(
        J.text(cv, "$.data.create_time")
    )
    timed = changes.withColumn("et", F.timestamp_millis(text_to_ms(event_text, clock))).filter(F.col("et").isNotNull())
    fields = F.struct("msg_id", "payload", "reason", "source_table", "v")
    return timed.withWatermark("et", delay).select("et", F.inline(F.array(fields)))


def fact_stream(changes: DataFrame, table: str, types: tuple, layout: tuple) -> DataFrame:
    """Typed facts of one table with their event time, each once while the watermark covers its copies.

    An insert fact counts once per id, as in the batch job, and other changes
    once per payload (redeliveries and retries).
    """
    if types == cdc.INSERTS:
        return cdc.typed_changes(changes, table, types, layout, keep=("et",)).dropDuplicatesWithinWatermark(["id"])
    return cdc.typed_changes(changes, table, types, layout, keep=("et", "payload")).dropDuplicatesWithinWatermark(["payload"]).drop("payload")


def product_stats_query(
    spark: SparkSession, log_topic: str, change_topic: str, products: DataFrame, out: str, checkpoint: str,
    window_ms: int = STATS_WINDOW_MS, log_delay: str = "3 seconds", change_delay: str = "3 seconds",
    clock: Clock = DEFAULT_CLOCK, available_now: bool = True,
) -> StreamingQuery:
    """Windowed product statistics from the log and change streams, one watermark per input.

    Clicks and impressions come from the log stream; favourites, cart adds,
    reviews, refunds and ordered lines from the change stream.  Items behind
    their input's watermark are dropped.  Distinct orders are
    counted by two chained aggregates, as in the batch job.
    Paid amounts come from joining callbacks to order lines on the stream, so
    a window closes half an hour after its end, when none can come any more.
    Unlike the batch job, ordered lines are counted without their header
    join (a line carries the order time).
    """
    events = _stream_log_events(read_topic(spark, log_topic), log_delay)
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    money0 = F.lit(0).cast("decimal(16,2)")
    cols = ("display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct")
    amounts = ("order_amount", "refund_amount", "payment_amount")

    def item(df, src, oid, **m):
        out = [F.col("et"), F.col("sku_id"), src.alias("_src"), oid.cast("bigint").alias("_oid")]
        out += [(m.get(c, zero)).cast("bigint").alias(c) for c in cols]
        out += [(m.get(c, money0)).cast("decimal(16,2)").alias(c) for c in amounts]
        return df.select(*out)

    click = F.col("_click")
    views = item(
        stats.product_views(events, "et").withColumnRenamed("_sku", "sku_id"), F.when(click, "click").otherwise("display"), F.lit(None),
        click_ct=F.when(click, one).otherwise(zero), display_ct=F.when(click, zero).otherwise(one),
    )

    changes = _change_events(spark, change_topic, change_delay, clock)
    # One pass, and one state, for the insert facts of all tables.
    facts = cdc.typed_inserts(changes, tuple(PRODUCT_FACTS), keep=("et",)).dropDuplicatesWithinWatermark(["source_table", "id"])
    src = F.create_map(*[F.lit(text) for pair in PRODUCT_FACTS.items() for text in pair])[F.col("source_table")]

    def of(table, value, other=zero):
        return F.when(F.col("source_table") == table, F.coalesce(value, other)).otherwise(other)

    activity = item(
        facts, src, F.when(F.col("source_table").isin("order_detail", "order_refund_info"), F.col("order_id")),
        favor_ct=of("favor_info", one), cart_ct=of("cart_info", one), comment_ct=of("comment_info", one),
        good_comment_ct=of("comment_info", F.when(F.col("appraise") == GOOD_APPRAISE, one)),
        order_sku_num=of("order_detail", F.col("sku_num")),
        order_amount=of("order_detail", F.col("split_total_amount"), money0),
        refund_amount=of("order_refund_info", F.col("refund_amount"), money0),
    )
    # Paid lines: each callback joined to its order's lines placed in the 30
    # minutes before it (a time-bounded stream-stream join), counted at the
    # payment's creation time.
    lines = fact_stream(changes, "order_detail", cdc.INSERTS, cdc.ORDER_DETAIL)
    pays = fact_stream(changes, "payment_info", ("update",), cdc.PAYMENT_INFO).select(
        F.col("order_id").alias("p_order_id"), F.col("et").alias("p_et"),
        F.timestamp_millis(text_to_ms(F.col("create_time"), clock)).alias("p_created"),
    )
    paid_lines = lines.select(
        F.col("order_id").alias("l_order_id"), F.col("sku_id").alias("l_sku_id"),
        F.col("split_total_amount").alias("l_amount"), F.col("et").alias("l_et"),
    ).join(
        pays,
        F.expr(f"l_order_id = p_order_id AND l_et BETWEEN p_et - INTERVAL {PAYMENT_WINDOW_S} SECONDS AND p_et"),
        "inner",
    )
    paid = paid_lines.filter(F.col("p_created").isNotNull()).select(
        F.col("p_created").alias("et"), F.col("l_sku_id").alias("sku_id"), F.col("l_order_id").alias("order_id"),
        F.col("l_amount").alias("amount"),
    )
    paid = item(paid, F.lit("payment"), F.col("order_id"), payment_amount=F.coalesce(F.col("amount"), money0))
    items = views.unionByName(activity).unionByName(paid)
    items = items.filter(F.col("sku_id").isNotNull())
    size = f"{window_ms // 1000} seconds"
    sums = [F.sum(c).cast("bigint").alias(c) for c in cols] + [F.sum(c).cast("decimal(16,2)").alias(c) for c in amounts]
    # One row of state per window, SKU, source and order; these rows are then summed and counted per window and SKU.
    per_order = items.groupBy(F.window("et", size).alias("w"), "sku_id", "_src", "_oid").agg(*sums)
    agg = per_order.groupBy("w", "sku_id").agg(
        *sums,
        *[
            F.count(F.when(F.col("_src") == src, F.col("_oid"))).alias(name)
            for src, name in (("order", "order_ct"), ("refund", "refund_order_ct"), ("payment", "paid_order_ct"))
        ],
    )
    measures = agg.select(
        F.unix_millis(F.col("w.start")).alias("_stt"), F.unix_millis(F.col("w.end")).alias("_edt"), "sku_id", *cols, *amounts,
        "order_ct", "refund_order_ct", "paid_order_ct",
    )
    rows = stats.product_stats(measures, products, clock)
    stored = sinks.stats_rows(rows, stats.PRODUCT_COLUMNS)
    w = _file_sink(stored, out, checkpoint, "dt")
    return start_query(spark, w, available_now)


def product_stats_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay both topics through the running product-statistics query; returns the appended windows."""
    wh = Warehouse(spark, base_dir)
    run = run_folder(spark, "product_stats_live")
    logs_topic = land_topic(wh.app_log(), f"{run}/app_log")
    changes_topic = land_topic(wh.db_changes(), f"{run}/db_changes")
    products = dims.product_dimension(wh.table("sku_info"), wh.table("spu_info"), wh.table("base_trademark"), wh.table("base_category3"))
    _finish(product_stats_query(spark, logs_topic, changes_topic, products, f"{run}/product_stats", f"{run}/checkpoints/product_stats"))
    return read_result(spark, f"{run}/product_stats")


# Wide orders ----------------------------------------------------------------------


def order_lines_stream(changes: DataFrame) -> DataFrame:
    """Same-day join of order headers and lines on a change stream; ``_oet`` is the order's event time.

    Join state is bounded by a one-day time range on both sides.
    """
    heads = fact_stream(changes, "order_info", cdc.INSERTS, cdc.ORDER_INFO).select(
        F.col("id").alias("order_id"), *orders.ORDER_COLUMNS, F.col("et").alias("_oet")
    )
    details = fact_stream(changes, "order_detail", cdc.INSERTS, cdc.ORDER_DETAIL).select(
        F.col("id").alias("detail_id"), F.col("order_id").alias("_d_order_id"), *orders.LINE_COLUMNS,
        F.col("create_time").alias("_line_time"), F.col("et").alias("_det"),
    )
    return details.join(
        heads,
        F.expr(
            "_d_order_id = order_id AND substring(_line_time, 1, 10) = substring(create_time, 1, 10) "
            "AND _det BETWEEN _oet - INTERVAL 1 DAY AND _oet + INTERVAL 1 DAY"
        ),
        "inner",
    ).select(*orders.ORDER_LINE_COLUMNS, "_oet")


def write_wide(rows: DataFrame, out: str, batch_id: int, messages: str | None) -> None:
    """Write one batch of wide rows, and the same rows as JSON messages of a topic if one is named.

    Both lie under ``batch_id=<id>``, so a replayed batch replaces its own.
    """
    rows = rows.persist()
    try:
        rows.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={int(batch_id)}")
        if messages:
            sinks.json_messages(rows).write.mode("overwrite").parquet(f"{messages.rstrip('/')}/batch_id={int(batch_id)}")
    finally:
        rows.unpersist()


def order_wide_query(
    spark: SparkSession, change_topic: str, dimensions, out: str, checkpoint: str,
    delay: str = "3 seconds", clock: Clock = DEFAULT_CLOCK, available_now: bool = True, messages: str | None = None,
) -> StreamingQuery:
    """Same-day header-to-line join on the change stream, enriched per micro-batch.

    Every micro-batch calls ``dimensions()`` for the current province, user and
    product tables, so a dimension update reaches the orders that follow it
    while rows already written stay as they were.  ``messages`` names a topic
    folder that gets the wide lines as JSON messages too.
    """
    changes = _change_events(spark, change_topic, delay, clock)
    joined = order_lines_stream(changes).drop("_oet")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        provinces, users, products = dimensions()
        write_wide(orders.order_wide(orders.enrich_lines(batch, provinces, users, products)), out, batch_id, messages)

    w = joined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(enrich)
    return start_query(spark, w, available_now)


def order_wide_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the change log through the running wide-order query; returns the written wide lines."""
    return replay_with_dimensions(spark, base_dir, "order_wide", order_wide_query)


def replay_with_dimensions(spark: SparkSession, base_dir: str, job: str, start: Callable[..., StreamingQuery], chunks: int = 3) -> DataFrame:
    """Replay the change log through routing and a query that looks up the dimensions which routing keeps.

    The log arrives in chunks. Both queries go on from their checkpoints with
    each, so a changed dimension row reaches the rows of its chunk and of later
    ones, and what was written before stays.
    """
    run = run_folder(spark, f"{job}_live")
    inputs = Inputs(spark, base_dir)
    inputs.rules.write.mode("overwrite").parquet(f"{run}/rules")
    store = dimension_store(spark, f"{run}/dims")
    start_dimensions(inputs, store)
    for topic in land_chunks(inputs.wh.db_changes(), f"{run}/db_changes", chunks):
        _finish(route_query(spark, topic, f"{run}/rules", f"{run}/facts", f"{run}/dims", f"{run}/checkpoints/route"))
        _finish(start(spark, topic, lambda: current_dimensions(store), f"{run}/{job}", f"{run}/checkpoints/{job}"))
    return read_result(spark, f"{run}/{job}")


# Log split with flag repair ------------------------------------------------------


def split_batch(batch: DataFrame, batch_id: int, out: str, clock: Clock = DEFAULT_CLOCK) -> None:
    """Split one micro-batch of log messages and repair their new-visitor flags.

    Rows with a ``mid`` are not messages: they name the first claimed day of
    every device that claims to be new in this batch. Outputs go to
    ``<kind>/batch_id=<id>``, so replaying a batch after a failure replaces its
    own files and nothing is written twice.
    """
    base, tag = out.rstrip("/"), f"batch_id={int(batch_id)}"
    batch.persist()  # each further read of the batch would run the stream's stateful steps again
    classified = logs.classify_logs(logs.log_messages(batch.filter(F.col("mid").isNull()))).persist()
    try:
        events = logs.valid_events(classified)
        firsts = batch.filter(F.col("mid").isNotNull()).select("mid", "first_new_day")
        right = logs.claim_minutes(events, clock).join(firsts, on="mid").filter("day = first_new_day").select("mid", "minute")
        repaired = logs.repair_new_flag(events, right)
        rejects = classified.filter(F.col("reason").isNotNull()).select("msg_id", "msg_time", "payload", "reason")
        for name, rows in (
            ("start_log", logs.start_log(repaired)),
            ("page_log", logs.page_columns(repaired)),
            ("display_log", logs.display_log(events)),
            ("log_rejects", rejects),
        ):
            rows.write.mode("overwrite").parquet(f"{base}/{name}/{tag}")
    finally:
        classified.unpersist()
        batch.unpersist()


def log_split_query(
    spark: SparkSession, topic: str, out: str, checkpoint: str, dedupe_delay: str = "2 hours",
    clock: Clock = DEFAULT_CLOCK, available_now: bool = True,
) -> StreamingQuery:
    """Route the running log into start, page, display and reject tables.

    Identical payloads arriving within ``dedupe_delay`` of each other are
    kept once. The first claimed day of each device is a running aggregate in
    the query's state store: a batch touches only the devices that claim to be
    new in it, and a busy device is one row before it is shuffled. These days
    never expire, as a device's first claimed day stays its first.
    """
    raw = read_topic(spark, topic).withWatermark("msg_time", dedupe_delay)
    events = logs.valid_events(logs.classify_logs(raw))
    rows = raw.dropDuplicatesWithinWatermark(["payload"]).unionByName(logs.first_new_days(events, clock), allowMissingColumns=True)
    w = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: split_batch(df, bid, out, clock)
    )
    return start_query(spark, w, available_now)


def log_split_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the behaviour log through the running split; returns the page events with their flags as repaired on arrival."""
    inputs = Inputs(spark, base_dir)
    run = run_folder(spark, "log_split_live")
    topic = land_topic(inputs.wh.app_log(), f"{run}/app_log")
    declare_result(spark, f"{run}/page_log", inputs.pages.schema)
    _finish(log_split_query(spark, topic, run, f"{run}/checkpoints/split"))
    return read_result(spark, f"{run}/page_log").select(*inputs.pages.columns)


# Bounces ----------------------------------------------------------------------------


def _stream_pages(raw: DataFrame, delay: str) -> DataFrame:
    events = _stream_log_events(raw, delay)
    v = F.col("v")
    return events.filter((F.col("kind") == "page") & F.col("mid").isNotNull()).select(
        "et", "mid", "msg_id", "ts",
        J.text(v, "$.page.page_id").alias("page_id"),
        J.text(v, "$.page.last_page_id").alias("last_page_id"),
        J.text(v, "$.common.ar").alias("ar"), J.text(v, "$.common.ch").alias("ch"),
        J.text(v, "$.common.vc").alias("vc"), F.col("is_new_claim").alias("is_new"),
    )


def bounces_stream(pages: DataFrame, followers: DataFrame, timeout_ms: int) -> DataFrame:
    """Visit entries with no follower in ``[ts, ts + timeout)``, as a stream.

    A left outer stream-stream join on the device with that time range keeps
    each entry in state until the watermark passes its timeout, then emits it
    with null follower columns when none arrived; matched rows are dropped.
    A follower at exactly the timeout does not cancel the bounce.

    The join is also on spans of the timeout's length: an entry's followers lie
    in its own span or the next. So a busy device spreads over many tasks, and
    an entry is compared with the pages around it only.
    """
    span = F.floor(F.col("ts") / F.lit(int(timeout_ms)))
    entries = pages.filter(traffic.is_entry()).withColumn("_span", span)
    f = followers.select(
        F.col("mid").alias("f_mid"), F.col("msg_id").alias("f_msg_id"), F.col("et").alias("f_et"),
        F.explode(F.array(span, span - 1)).alias("f_span"),
    )
    cond = F.expr(
        f"mid = f_mid AND _span = f_span AND f_msg_id <> msg_id AND f_et >= et AND f_et < et + INTERVAL {int(timeout_ms)} MILLISECONDS "
        "AND (f_et > et OR f_msg_id > msg_id)"
    )
    joined = entries.join(f, cond, "leftOuter")
    return joined.filter(F.col("f_msg_id").isNull()).select(
        "msg_id", "mid", "page_id", "ts", "ar", "ch", "vc", "is_new", "et"
    )


def last_of_sessions(pages: DataFrame, timeout_ms: int) -> DataFrame:
    """The last page of each device's runs of pages that follow each other in under ``timeout_ms``.

    Session windows hold one row of state per device and open run, and give it
    out once the watermark has passed the run's timeout. A session takes in
    what starts at its very end, so its gap is a millisecond under the timeout.
    """
    first = ["ts", "msg_id"]
    page = F.struct(*first, *[c for c in pages.columns if c not in (*first, "et", "mid")])
    runs = pages.groupBy("mid", F.session_window("et", f"{int(timeout_ms) - 1} milliseconds")).agg(F.max(page).alias("page"))
    return runs.select("mid", "page.*")


def user_jump_query(
    spark: SparkSession, topic: str, out: str, checkpoint: str, timeout_ms: int = 10_000,
    delay: str = TRAFFIC_WATERMARK, available_now: bool = True,
) -> StreamingQuery:
    """Write bounces as they become final (the watermark has passed entry time plus timeout).

    A page without a follower in under the timeout ends a session of its
    device, so bounces are the visit entries among the last pages of sessions.
    """
    pages = _stream_pages(read_topic(spark, topic), delay)
    rows = last_of_sessions(pages, timeout_ms).filter(traffic.is_entry())
    w = _file_sink(rows.select("msg_id", "mid", "page_id", "ts", "ar", "ch", "vc", "is_new"), out, checkpoint)
    return start_query(spark, w, available_now)


def user_jump_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the behaviour log through the running bounce query; returns the bounces emitted."""
    run = run_folder(spark, "user_jump_live")
    logs_topic = land_topic(Warehouse(spark, base_dir).app_log(), f"{run}/app_log")
    _finish(user_jump_query(spark, logs_topic, f"{run}/bounces", f"{run}/checkpoints/bounces"))
    return read_result(spark, f"{run}/bounces")


# Wide payments ----------------------------------------------------------------------


def payment_wide_query(
    spark: SparkSession, change_topic: str, dimensions, out: str, checkpoint: str,
    delay: str = "3 seconds", within_s: int = PAYMENT_WINDOW_S, clock: Clock = DEFAULT_CLOCK,
    available_now: bool = True, messages: str | None = None,
) -> StreamingQuery:
    """Payment callbacks joined on the stream to same-day order lines placed in the prior ``within_s``.

    One watermark covers the change stream (event time: a row's create_time,
    a payment's callback_time).  The header-to-line join keeps one day of
    state and the payment join ``within_s`` seconds; each micro-batch is then
    enriched with the current dimensions and written, as in ``order_wide_query``.
    """
    changes = _change_events(spark, change_topic, delay, clock)
    lines = order_lines_stream(changes)
    pays = fact_stream(changes, "payment_info", ("update",), cdc.PAYMENT_INFO).select(
        F.col("id").alias("_pay_id"), F.col("order_id").alias("_pay_order_id"),
        F.col("user_id").alias("_pay_user_id"), F.col("total_amount").alias("_pay_total_amount"),
        F.col("subject").alias("_pay_subject"), F.col("payment_type").alias("_pay_type"),
        F.col("create_time").alias("_pay_create_time"), F.col("callback_time").alias("_pay_callback_time"),
        F.col("et").alias("_cbet"),
    )
    paid = lines.join(
        pays,
        F.expr(f"order_id = _pay_order_id AND _oet BETWEEN _cbet - INTERVAL {int(within_s)} SECONDS AND _cbet"),
        "inner",
    ).drop("_oet", "_cbet")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        provinces, users, products = dimensions()
        # The payment's columns travel with the line, so two callbacks of one line stay two rows.
        rows = orders.enrich_lines(batch, provinces, users, products).drop("user_id", "total_amount").withColumnsRenamed(
            {
                "_pay_id": "payment_id", "_pay_subject": "subject", "_pay_type": "payment_type",
                "_pay_create_time": "payment_create_time", "_pay_callback_time": "callback_time",
                "_pay_user_id": "user_id", "_pay_total_amount": "total_amount", "create_time": "order_create_time",
            }
        )
        write_wide(rows.select(*orders.PAYMENT_WIDE_COLUMNS), out, batch_id, messages)

    w = paid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(enrich)
    return start_query(spark, w, available_now)


def payment_wide_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the change log through the running wide-payment query; returns the written paid lines."""
    return replay_with_dimensions(spark, base_dir, "payment_wide", payment_wide_query)
