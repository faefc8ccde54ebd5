"""Shared derivations of one warehouse folder, built lazily and reused by the jobs.

Each property is a DataFrame plan; nothing runs until a job's result is
written or collected.  Only typed log events and the changes and facts of
product statistics, which jobs read several times over, are first written to
the session's checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import BOUNCE_TIMEOUT_MS, DEFAULT_CLOCK, STATS_WINDOW_MS, Clock
from shoptide.llm.staging import staged
from shoptide.operators import cdc, dims, logs, orders, stats, traffic
from shoptide.session import ensure_utc
from shoptide.sources.tables import Warehouse

SNAPSHOT_TABLES = ("user_info", "sku_info", "spu_info", "base_trademark", "base_category3", "base_province")


class Inputs:
    def __init__(self, spark: SparkSession, base_dir: str, clock: Clock = DEFAULT_CLOCK):
        ensure_utc(spark)
        self.spark = spark
        self.wh = Warehouse(spark, base_dir)
        self.clock = clock
        self._plans: dict = {}

    # Behaviour log -----------------------------------------------------

    @cached_property
    def log_messages(self) -> DataFrame:
        return logs.log_messages(self.wh.app_log())

    @cached_property
    def log_classified(self) -> DataFrame:
        return logs.classify_logs(self.log_messages)

    @cached_property
    def log_events(self) -> DataFrame:
        return logs.valid_events(self.log_classified)

    @cached_property
    def event_fields(self) -> DataFrame:
        """Usable events with their typed fields, parsed once and stored: repairs, visits and bounces read them several times."""
        return staged(logs.event_fields(self.log_events), "log-events")

    @cached_property
    def right_minutes(self) -> DataFrame:
        return logs.first_day_minutes(self.event_fields, self.clock)

    def repaired(self, rows: DataFrame) -> DataFrame:
        """Rows with the repaired new-visitor flag in place of the claim."""
        columns = ["is_new" if c == "is_new_claim" else c for c in rows.columns]
        return logs.repair_new_flag(rows, self.right_minutes).select(*columns)

    @cached_property
    def sent_pages(self) -> DataFrame:
        """Typed pages with the new-visitor claim as sent."""
        return logs.pages_of(self.event_fields)

    @cached_property
    def pages(self) -> DataFrame:
        return self.repaired(self.sent_pages)

    @cached_property
    def starts(self) -> DataFrame:
        return self.repaired(logs.starts_of(self.event_fields))

    # Visits and bounces are few, so they are found first and repaired after.
    @cached_property
    def visits(self) -> DataFrame:
        return self.repaired(traffic.unique_visits(self.sent_pages, self.clock))

    def bounces(self, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
        return self._memo(("bounces", timeout_ms), lambda: self.repaired(traffic.bounces(self.sent_pages, timeout_ms)))

    def visitor_stats(self, window_ms: int = STATS_WINDOW_MS, align_to_zone: bool = False) -> DataFrame:
        def build():
            repaired = [
                self.repaired(rows)
                for rows in (self.sent_pages, traffic.unique_visits(self.sent_pages, self.clock), traffic.bounces(self.sent_pages))
            ]
            return traffic.visitor_stats(traffic.visitor_measures(*repaired), window_ms, self.clock, align_to_zone)

        return self._memo(("visitor_stats", window_ms, align_to_zone), build)

    # Change records ----------------------------------------------------

    @cached_property
    def change_messages(self) -> DataFrame:
        return cdc.change_messages(self.wh.db_changes())

    @cached_property
    def changes_classified(self) -> DataFrame:
        """Changes for typed facts, without their rows as texts."""
        return cdc.classify_changes(self.change_messages, texts=False)

    @cached_property
    def changes(self) -> DataFrame:
        return cdc.valid_changes(cdc.classify_changes(self.change_messages))

    @cached_property
    def rules(self) -> DataFrame:
        return self.wh.rules()

    @cached_property
    def routed(self) -> DataFrame:
        return cdc.route_changes(self.changes, self.rules)

    @cached_property
    def provision(self) -> DataFrame:
        return cdc.dim_provision(self.rules)

    def snapshot_rows(self, source_tables: tuple = SNAPSHOT_TABLES) -> DataFrame:
        """Rows of the given snapshot tables as their dimension tables hold them."""
        rules = cdc.normalise_rules(self.rules)
        insert_rules = rules.filter((F.col("operate_type") == "insert") & (F.col("kind") == "dim"))
        listed = cdc.insert_rule_columns(self.rules)
        maps = None
        for name in source_tables:
            snap = self.wh.table(name)
            if listed.get(name):
                snap = snap.select(*[c for c in snap.columns if c in listed[name]])
            m = dims.snapshot_map(snap, name, self.clock)
            maps = m if maps is None else maps.unionByName(m)
        return dims.snapshot_rows(maps, insert_rules)

    def dim_rows(self, source_tables: tuple = SNAPSHOT_TABLES) -> DataFrame:
        """Current dimension rows (``dim_table, pk, attrs``) of the given snapshot tables."""
        base = dims.snapshot_cells(self.snapshot_rows(source_tables))
        routed = self.routed
        if set(source_tables) != set(SNAPSHOT_TABLES):
            # A single dimension only needs its own changes.
            routed = routed.filter(F.col("source_table").isin(*source_tables))
        events = dims.routed_dim_events(routed)
        rows = dims.upsert_state(events, base)
        return dims.with_declared_columns(rows, self.provision)

    # Facts -------------------------------------------------------------

    @cached_property
    def insert_facts(self) -> DataFrame:
        return cdc.all_insert_facts(self.changes_classified)

    @cached_property
    def orders(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "order_info")

    @cached_property
    def details(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "order_detail")

    @cached_property
    def payments(self) -> DataFrame:
        return cdc.payment_facts(self.changes_classified)

    @cached_property
    def favors(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "favor_info")

    @cached_property
    def carts(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "cart_info")

    @cached_property
    def refunds(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "order_refund_info")

    @cached_property
    def comments(self) -> DataFrame:
        return cdc.facts_of(self.insert_facts, "comment_info")

    # Orders ------------------------------------------------------------

    @cached_property
    def products(self) -> DataFrame:
        return dims.product_dimension(
            self.wh.table("sku_info"), self.wh.table("spu_info"),
            self.wh.table("base_trademark"), self.wh.table("base_category3"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        return orders.order_lines(self.orders, self.details, clock=self.clock)

    def _memo(self, key, build):
        if key not in self._plans:
            self._plans[key] = build()
        return self._plans[key]

    def enriched(self, as_of=None) -> DataFrame:
        return self._memo(("enriched", as_of), lambda: orders.enrich_lines(
            self.lines, self.wh.table("base_province"), self.wh.table("user_info"), self.products, as_of
        ))

    def wide(self, as_of=None) -> DataFrame:
        return self._memo(("wide", as_of), lambda: orders.order_wide(self.enriched(as_of)))

    def paid(self, as_of=None) -> DataFrame:
        return self._memo(("paid", as_of), lambda: orders.payment_wide(self.payments, self.wide(as_of), clock=self.clock))

    # Statistics --------------------------------------------------------

    def province_stats(self, window_ms: int = STATS_WINDOW_MS) -> DataFrame:
        return self._memo(("province_stats", window_ms), lambda: stats.province_stats(
            orders.with_province(self.lines, self.wh.table("base_province")), window_ms, self.clock
        ))

    def product_stats(self, window_ms: int = STATS_WINDOW_MS) -> DataFrame:
        def build():
            # Stored with their parsed payload, so facts and payments need no second pass over the topic.
            usable = cdc.valid_changes(self.changes_classified)
            changes = staged(usable.select("msg_id", "v", "reason", "source_table"), "changes")
            facts = staged(cdc.all_insert_facts(changes), "insert-facts")
            placed, details, favors, carts, comments, refunds = (
                cdc.facts_of(facts, table)
                for table in ("order_info", "order_detail", "favor_info", "cart_info", "comment_info", "order_refund_info")
            )
            lines = orders.order_lines(placed, details, clock=self.clock)
            items = stats.product_items(
                self.log_events, favors, carts, comments,
                lines, orders.paid_lines(cdc.payment_facts(changes), lines, clock=self.clock), refunds, self.clock,
            )
            return stats.product_stats(stats.product_measures(items, window_ms), self.products, self.clock)

        return self._memo(("product_stats", window_ms), build)
