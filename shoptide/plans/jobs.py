"""The warehouse's named jobs.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file per input table, and returns the job's result as a DataFrame plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import BOUNCE_SWEEP_MS, DEFAULT_CLOCK, HOUR_MS, LATE_DELAY_MS, ORDER_TOLERANCE_S
from shoptide.functions import json as J
from shoptide.functions.time import timestamp_to_text
from shoptide.operators import cdc, dims, keywords, logs, orders, reports, traffic, visits as visit_ops
from shoptide.plans.inputs import Inputs
from shoptide.sources.messages import distinct_msg_ids
from shoptide.sources.stored import StoredTable
from shoptide.streaming.topics import run_folder


# Behaviour log ---------------------------------------------------------


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log messages, one per msg_id, with their arrival date in business time.

    The archive writer (``sources.sinks.write_log_archive``) partitions this by ``dt``.
    """
    raw = Inputs(spark, base_dir).wh.app_log()
    return distinct_msg_ids(raw).select(
        "msg_id",
        F.substring(timestamp_to_text(F.col("msg_time"), DEFAULT_CLOCK), 1, 10).alias("dt"),
        "payload",
    )


def log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept log message routed to start, page or reject, with the repaired new-visitor flag."""
    return logs.log_split(Inputs(spark, base_dir).log_messages)


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable log messages with the first failing check (unparsable, no_common, no_ts), kept for inspection."""
    return logs.log_rejects(Inputs(spark, base_dir).log_messages)


def start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """App start events with device fields, repaired new-visitor flag, entry and loading time."""
    return Inputs(spark, base_dir).starts


def page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view events with device fields, repaired new-visitor flag and page fields, text kept exactly."""
    return Inputs(spark, base_dir).pages


def display_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product or activity display shown on a page, with its position."""
    return logs.display_log(Inputs(spark, base_dir).log_events)


def new_flag_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: first day it claimed to be new, its claims, and how many were corrected to '0'."""
    return logs.new_flag_summary(Inputs(spark, base_dir).log_events)


def late_log_events(spark: SparkSession, base_dir: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Events that arrived behind the arrival-order watermark (largest earlier ts minus the delay)."""
    return logs.late_events(Inputs(spark, base_dir).log_events, delay_ms)


def visit_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page events that open a visit (no previous page)."""
    events = Inputs(spark, base_dir).log_events
    v = F.col("v")
    pages = events.filter(F.col("kind") == "page").select(
        "msg_id", "mid", J.text(v, "$.page.page_id").alias("page_id"), J.text(v, "$.page.last_page_id").alias("last_page_id"), "ts"
    )
    return traffic.visit_entries(pages).select("msg_id", "mid", "page_id", "ts")


def search_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search phrases typed on product-list pages, exactly as typed."""
    return keywords.search_phrases(Inputs(spark, base_dir).log_events)


# Traffic -----------------------------------------------------------------

VISIT_COLUMNS = ("mid", "visit_date", "msg_id", "ts", "page_id", "ar", "ch", "vc", "is_new")
JUMP_COLUMNS = ("msg_id", "mid", "page_id", "ts", "ar", "ch", "vc", "is_new")


def unique_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily visitors: each device's first visit-opening page per business day."""
    return Inputs(spark, base_dir).visits.select(*VISIT_COLUMNS)


def user_jump_detail(spark: SparkSession, base_dir: str, timeout_ms: int = 10_000) -> DataFrame:
    """Bounces: visit-opening pages no other page of the device follows within the timeout."""
    return Inputs(spark, base_dir).bounces(timeout_ms).select(*JUMP_COLUMNS)


def bounce_timeout_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily entries and bounces under several timeouts, to choose the bounce timeout."""
    return traffic.bounce_sweep(Inputs(spark, base_dir).sent_pages, BOUNCE_SWEEP_MS)


def visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second traffic windows by app version, channel, area and new-visitor flag."""
    return Inputs(spark, base_dir).visitor_stats()


def visitor_stats_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic windows of one business-time hour, for backfills and coarse dashboards."""
    return Inputs(spark, base_dir).visitor_stats(HOUR_MS, align_to_zone=True)


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per business day and channel (HyperLogLog)."""
    return traffic.approx_daily_visitors(Inputs(spark, base_dir).sent_pages)


def visitors_by_new_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily traffic totals for new and returning visitors."""
    return reports.visitors_by_new_flag(Inputs(spark, base_dir).visitor_stats())


def visitors_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors, page views, bounces and new visitors per hour of each day."""
    return reports.visitors_by_hour(Inputs(spark, base_dir).visitor_stats())


def pv_total_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page-view total with the number of statistics rows behind it."""
    return reports.pv_total(Inputs(spark, base_dir).visitor_stats())


def uv_total_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily visitor total with the number of statistics rows behind it."""
    return reports.uv_total(Inputs(spark, base_dir).visitor_stats())


def visitor_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five daily traffic metrics (visitors, page views, bounce rate, visit seconds, pages per visit) for new versus returning visitors."""
    return reports.visitor_scorecard(Inputs(spark, base_dir).visitor_stats())


def hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free 24-hour series of visitors, page views and new visitors per day."""
    return reports.hourly_series(Inputs(spark, base_dir).visitor_stats())


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per visit: its opening page, time span, number of pages, duration and exit page."""
    return visit_ops.visits(Inputs(spark, base_dir).sent_pages)


def purchase_funnel_day(
    spark: SparkSession, base_dir: str, steps: tuple[str, ...] = visit_ops.FUNNEL_STEPS
) -> DataFrame:
    """Daily visits per channel that get from a product page to the cart, checkout and completed payment."""
    return visit_ops.purchase_funnel(Inputs(spark, base_dir).sent_pages, steps)


def display_clicks_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily click rate of product displays by kind and position."""
    return visit_ops.display_clicks(Inputs(spark, base_dir).log_events)


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's first-time devices that visit again on later days."""
    return visit_ops.retention(Inputs(spark, base_dir).sent_pages)


# Change records ------------------------------------------------------------


def change_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated change records with normalised operation, commit time, key and data as text."""
    return cdc.change_clean(Inputs(spark, base_dir).change_messages)


def change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages that cannot be routed, with the first failing check."""
    return cdc.change_rejects(Inputs(spark, base_dir).change_messages)


def change_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes routed by the rule table into fact and dimension outputs, data pruned to the listed columns."""
    inp = Inputs(spark, base_dir)
    return inp.routed.select("msg_id", "source_table", "operate_type", "kind", "sink_table", "sink_pk", "data")


def dim_provision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension tables the routing rules require, with key and columns."""
    return Inputs(spark, base_dir).provision


def dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every dimension table: snapshots with routed changes applied in order."""
    return Inputs(spark, base_dir).dim_rows()


def dim_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past and current version of each dimension row with its period of validity.

    The versions lie in a stored table that starts from the snapshots and takes
    the changes in as a batch, as it would take in every later one.
    """
    inp = Inputs(spark, base_dir)
    table = StoredTable(spark, f"{run_folder(spark, 'dim_history')}/versions", dims.STORED_HISTORY, dims.ROW_KEY)
    table.merge(dims.first_versions(inp.snapshot_rows()), lambda _rows, first: first)
    table.merge(dims.routed_dim_events(inp.routed), dims.merge_history)
    return dims.with_declared_columns(table.read().select(*dims.HISTORY_COLUMNS), inp.provision)


def dim_changes_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily inserts, updates, deletes and keyless changes of each dimension table."""
    return dims.changes_audit(Inputs(spark, base_dir).routed)


def dim_sku_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed current SKU dimension after price updates and deletions."""
    rows = Inputs(spark, base_dir).dim_rows(("sku_info",))
    return dims.typed_sku(rows.filter(F.col("dim_table") == "dim_sku_info"))


def dim_user_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed current user dimension, including users registered during the log span."""
    rows = Inputs(spark, base_dir).dim_rows(("user_info",))
    return dims.typed_user(rows.filter(F.col("dim_table") == "dim_user_info"))


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order headers as placed (first insert per order id)."""
    return Inputs(spark, base_dir).orders


def order_detail_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines as placed (first insert per line id)."""
    return Inputs(spark, base_dir).details


def payment_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payment callbacks, one row per update message."""
    return Inputs(spark, base_dir).payments


def favor_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed favourite additions (first insert per id)."""
    return Inputs(spark, base_dir).favors


def cart_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed cart additions (first insert per id)."""
    return Inputs(spark, base_dir).carts


def refund_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed refund requests per order line (first insert per id)."""
    return Inputs(spark, base_dir).refunds


def comment_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product reviews with their rating code (first insert per id)."""
    return Inputs(spark, base_dir).comments


def order_status_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders and amounts by current status (for example paid versus unpaid)."""
    return reports.order_status_day(orders_current(spark, base_dir))


def orders_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order after inserts, status updates and deletes.

    The orders lie in a stored table that merges the changes as one batch of many.
    """
    inp = Inputs(spark, base_dir)
    events = (
        inp.changes.filter(
            (F.col("source_table") == "order_info")
            & F.col("operate_type").isin("insert", "update", "delete")
        )
        .select(F.lit("order_info").alias("dim_table"), "pk", "msg_id", "operate_type", "data")
        .filter(F.col("pk").isNotNull())
    )
    table = StoredTable(spark, f"{run_folder(spark, 'orders_current')}/orders", dims.STORED_ROWS, dims.ROW_KEY)
    table.merge(events, dims.merge_changes)
    return dims.typed_order(dims.stored_state(table.read()))


# Orders ----------------------------------------------------------------------


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to their header placed on the same calendar day."""
    return Inputs(spark, base_dir).lines


def order_lines_tolerance(spark: SparkSession, base_dir: str, tolerance_s: int = ORDER_TOLERANCE_S) -> DataFrame:
    """Order lines joined to their header when the two times lie within the tolerance."""
    inp = Inputs(spark, base_dir)
    return orders.order_lines(inp.orders, inp.details, tolerance_s, inp.clock)


def unjoined_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines the same-day join drops, with the reason."""
    inp = Inputs(spark, base_dir)
    return orders.unjoined_order_lines(inp.orders, inp.details)


def order_wide(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Wide order lines enriched with user, province and product attributes; ages are as of a day, today by default."""
    return Inputs(spark, base_dir).wide(None if as_of is None else F.lit(as_of))


def payment_wide(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Paid order lines: callbacks joined to the wide lines of their order placed in the prior 30 minutes."""
    return Inputs(spark, base_dir).paid(None if as_of is None else F.lit(as_of))


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callbacks that join no wide order line, with the reason."""
    inp = Inputs(spark, base_dir)
    return orders.unmatched_payments(inp.payments, inp.wide(), clock=inp.clock)


def dim_lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension, wide order lines whose lookup key is null or finds no row."""
    return orders.dim_lookup_misses(Inputs(spark, base_dir).enriched())


def order_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order reconciled with its lines, payments and refunds."""
    inp = Inputs(spark, base_dir)
    return orders.order_settlement(orders_current(spark, base_dir), inp.details, inp.payments, inp.refunds)


def bought_together(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """For each SKU the other SKUs most often ordered with it."""
    return orders.bought_together(Inputs(spark, base_dir).details, limit)


def province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second order counts and amounts per province."""
    return Inputs(spark, base_dir).province_stats()


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second activity, sales, payment, refund and review statistics per SKU with product attributes."""
    return Inputs(spark, base_dir).product_stats()


# Keywords --------------------------------------------------------------------


def extract_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of every search phrase, one row per token occurrence."""
    phrases = keywords.search_phrases(Inputs(spark, base_dir).log_events)
    return keywords.extract_keywords(phrases, "fullword")


def extract_keywords_dict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of search phrases with Chinese runs cut into dictionary words."""
    inp = Inputs(spark, base_dir)
    toks = keywords.extract_keywords(keywords.search_phrases(inp.log_events), "fullword")
    words = keywords.normalised_words(inp.wh.table("word_dict"))
    # One scalar, the longest dictionary word, bounds the candidate substrings.
    longest = words.agg(F.max(F.length("word"))).first()[0] or 1
    return keywords.segment_with_dictionary(toks, words, longest)


def keyword_search_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second counts of searched keywords."""
    return keywords.keyword_search_stats(keywords.search_phrases(Inputs(spark, base_dir).log_events))


def keyword_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-name keywords weighted by clicks, cart adds and orders per window."""
    inp = Inputs(spark, base_dir)
    return keywords.keyword_product_stats(inp.product_stats(), keywords.name_keywords(inp.products))


def top_keywords_day(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """Daily top keywords by count, with the weighted popularity score."""
    inp = Inputs(spark, base_dir)
    search = keywords.keyword_search_stats(keywords.search_phrases(inp.log_events))
    product = keywords.keyword_product_stats(inp.product_stats(), keywords.name_keywords(inp.products))
    return keywords.top_keywords(search.unionByName(product), limit)


# Daily reports ---------------------------------------------------------------


def gmv_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross merchandise value per day (all placed order lines, paid or not)."""
    return reports.gmv(Inputs(spark, base_dir).product_stats())


def province_amounts_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order amount per province for the map view."""
    return reports.province_amounts(Inputs(spark, base_dir).province_stats())


def top_spu_day(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Daily top product families (SPUs) by order amount."""
    return reports.top_products(Inputs(spark, base_dir).product_stats(), "spu_id", "spu_name", limit)


def top_category_day(spark: SparkSession, base_dir: str, limit: int = 4) -> DataFrame:
    """Daily top level-3 categories by order amount."""
    return reports.top_products(Inputs(spark, base_dir).product_stats(), "category3_id", "category3_name", limit)


def top_trademark_day(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """Daily top brands (trademarks) by order amount."""
    return reports.top_products(Inputs(spark, base_dir).product_stats(), "tm_id", "tm_name", limit)
