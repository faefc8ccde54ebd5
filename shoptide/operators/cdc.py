"""Database change records: validation, routing by rule table, typed facts.

A change message is a JSON envelope ``table, type, ts, data{row after change}``.
It is a usable change when it is a JSON object with a non-null ``table`` and a
``data`` object holding at least one key.  ``bootstrap-insert`` counts as
``insert``.  Routing joins changes to the rule table on (table, operation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions import json as J
from shoptide.sources.messages import distinct_messages, with_columns_once, with_parsed

DATA_SCHEMA = "struct<data: map<string,string>>"


def row_texts(payload: F.Column) -> F.Column:
    """The row after the change as a map of texts, numbers as written.

    Objects and arrays come from the payload as it is, so numbers inside them stay numbers.
    """

    def nested(value: F.Column) -> F.Column:
        return value.startswith("{") | value.startswith("[")

    written = F.from_json(J.with_numbers_as_text(payload), DATA_SCHEMA).getField("data")
    plain = F.from_json(payload, DATA_SCHEMA).getField("data")

    def texts(row: F.Column) -> F.Column:
        mixed = F.map_zip_with(row, plain, lambda _k, text, value: F.when(nested(text), value).otherwise(text))
        return F.when(F.exists(F.map_values(row), nested), mixed).otherwise(row)

    return J.once(written, texts)


def change_messages(raw: DataFrame) -> DataFrame:
    """Distinct change messages with their payload parsed once (variant ``v``)."""
    return distinct_messages(raw, {"v": J.parse})


def classify_changes(messages: DataFrame, texts: bool = True) -> DataFrame:
    """Parse each change message; ``reason`` is null for usable changes.

    Adds the variant ``v`` (typed access), ``source_table``, ``operate_type``
    (normalised), ``commit_ts``, ``data`` (every key as text, numbers as
    written) and ``pk`` (``data.id``).  Typed facts need only ``v``; without
    ``texts`` the last two, which read the payload again, are left out.
    """
    df = messages if "v" in messages.columns else with_parsed(messages, {"v": J.parse})
    v = F.col("v")
    fields = with_columns_once(
        df,
        {
            "_object": F.coalesce(J.is_object_text(F.col("payload"), v), F.lit(False)),
            "_keys": J.key_count(v, "$.data"),
            "source_table": J.text(v, "$.table"),
            "_type": J.text(v, "$.type"),
        },
    )
    reason = (
        F.when(~F.col("_object"), F.lit("unparsable"))
        .when(F.col("source_table").isNull(), F.lit("no_table"))
        .when(F.col("_keys") < 1, F.lit("no_data"))
    )
    classified = fields.select(
        *df.columns,
        reason.alias("reason"),
        "source_table",
        F.when(F.col("_type") == "bootstrap-insert", F.lit("insert")).otherwise(F.col("_type")).alias("operate_type"),
        J.strict_int(v, "$.ts").alias("commit_ts"),
    )
    if not texts:
        return classified
    data = F.when(F.col("reason").isNull(), row_texts(F.col("payload")))
    return with_columns_once(classified, {"data": data}).withColumn("pk", F.try_element_at(F.col("data"), F.lit("id")))


def valid_changes(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def change_clean(messages: DataFrame) -> DataFrame:
    return valid_changes(classify_changes(messages)).select(
        "msg_id", "source_table", "operate_type", "commit_ts", "pk", "data"
    )


def change_rejects(messages: DataFrame) -> DataFrame:
    return (
        classify_changes(messages)
        .filter(F.col("reason").isNotNull())
        .select("msg_id", "msg_time", "payload", "reason")
    )


def normalise_rules(rules: DataFrame) -> DataFrame:
    """One rule per (source table, operation) with its kind ('fact', 'dim' or null)."""
    st = F.lower(F.col("sink_type"))
    return rules.dropDuplicates(["source_table", "operate_type"]).select(
        "source_table",
        "operate_type",
        F.when(st == "kafka", F.lit("fact")).when(st == "hbase", F.lit("dim")).alias("kind"),
        "sink_table",
        "sink_columns",
        F.when(F.coalesce(F.col("sink_pk"), F.lit("")) == "", F.lit("id")).otherwise(F.col("sink_pk")).alias("sink_pk"),
        "sink_extend",
    )


def prune_data(data: F.Column, sink_columns: F.Column) -> F.Column:
    """Keep payload keys listed in ``sink_columns`` (comma split, exact match); none listed keeps all."""
    keep = F.split(sink_columns, ",")
    pruned = F.map_filter(data, lambda k, _v: F.array_contains(keep, k))
    return F.when(F.coalesce(sink_columns, F.lit("")) == "", data).otherwise(pruned)


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes: matching rule, kind fact/dim, sink table and key, pruned data.

    The rule table is tiny and is broadcast by the planner's size estimate;
    changes without a rule, or with a sink type other than kafka/hbase, drop.
    """
    r = normalise_rules(rules).filter(F.col("kind").isNotNull())
    routed = changes.join(r, on=["source_table", "operate_type"], how="inner")
    return routed.withColumn("data", prune_data(F.col("data"), F.col("sink_columns")))


def change_routing(messages: DataFrame, rules: DataFrame) -> DataFrame:
    return route_changes(valid_changes(classify_changes(messages)), rules).select(
        "msg_id", "source_table", "operate_type", "kind", "sink_table", "sink_pk", "data"
    )


def dim_provision(rules: DataFrame) -> DataFrame:
    """Dimension tables the insert rules of type hbase require: key, trimmed columns, extension."""
    ins = rules.filter((F.col("operate_type") == "insert") & (F.lower(F.col("sink_type")) == "hbase"))
    w = Window.partitionBy("sink_table").orderBy("source_table")
    first = ins.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    cols = F.filter(F.transform(F.split(F.col("sink_columns"), ","), lambda c: F.trim(c)), lambda c: c != "")
    return first.select(
        F.col("sink_table").alias("dim_table"),
        F.when(F.coalesce(F.col("sink_pk"), F.lit("")) == "", F.lit("id")).otherwise(F.col("sink_pk")).alias("pk"),
        F.when(F.coalesce(F.col("sink_columns"), F.lit("")) == "", F.array().cast("array<string>"))
        .otherwise(cols)
        .alias("columns"),
        F.col("sink_extend").alias("extend"),
    )


def insert_rule_columns(rules: DataFrame) -> dict[str, list[str]]:
    """Per source table with a dimension insert rule, the rule's trimmed column list (empty when it lists none).

    The rule table is a small control table, read once on the driver to prune
    the snapshot scans to the listed columns.
    """
    rows = normalise_rules(rules).filter((F.col("operate_type") == "insert") & (F.col("kind") == "dim"))
    return {
        row["source_table"]: [c.strip() for c in (row["sink_columns"] or "").split(",") if c.strip()]
        for row in rows.select("source_table", "sink_columns").collect()
    }


# Typed fact layouts: (column, kind) with kind long, money or text.
ORDER_INFO = (
    ("id", "long"), ("user_id", "long"), ("province_id", "long"), ("order_status", "text"),
    ("total_amount", "money"), ("activity_reduce_amount", "money"), ("coupon_reduce_amount", "money"),
    ("original_total_amount", "money"), ("feight_fee", "money"),
    ("expire_time", "text"), ("create_time", "text"), ("operate_time", "text"),
)
ORDER_DETAIL = (
    ("id", "long"), ("order_id", "long"), ("sku_id", "long"), ("sku_name", "text"), ("order_price", "money"),
    ("sku_num", "long"), ("split_total_amount", "money"), ("split_activity_amount", "money"),
    ("split_coupon_amount", "money"), ("create_time", "text"),
)
PAYMENT_INFO = (
    ("id", "long"), ("order_id", "long"), ("user_id", "long"), ("payment_type", "text"),
    ("total_amount", "money"), ("subject", "text"), ("payment_status", "text"),
    ("create_time", "text"), ("callback_time", "text"),
)
FAVOR_INFO = (
    ("id", "long"), ("user_id", "long"), ("sku_id", "long"), ("spu_id", "long"),
    ("is_cancel", "text"), ("create_time", "text"),
)
CART_INFO = (
    ("id", "long"), ("user_id", "long"), ("sku_id", "long"), ("cart_price", "money"),
    ("sku_num", "long"), ("sku_name", "text"), ("create_time", "text"),
)
REFUND_INFO = (
    ("id", "long"), ("user_id", "long"), ("order_id", "long"), ("sku_id", "long"), ("refund_type", "text"),
    ("refund_num", "long"), ("refund_amount", "money"), ("create_time", "text"),
)
COMMENT_INFO = (
    ("id", "long"), ("user_id", "long"), ("sku_id", "long"), ("spu_id", "long"), ("order_id", "long"),
    ("appraise", "text"), ("create_time", "text"),
)


def _typed(v: F.Column, name: str, kind: str) -> F.Column:
    path = f"$.data.{name}"
    if kind == "long":
        return J.long(v, path).alias(name)
    if kind == "money":
        return J.decimal(v, path, 16, 2).alias(name)
    return J.text(v, path).alias(name)


def typed_changes(classified: DataFrame, table: str, types: tuple, layout: tuple, keep: tuple = ()) -> DataFrame:
    """Usable changes of one table and operation types, typed by field name (msg_id and ``keep`` kept)."""
    v = F.col("v")
    return (
        valid_changes(classified)
        .filter((F.col("source_table") == table) & J.text(v, "$.type").isin(*types))
        .select("msg_id", *keep, *[_typed(v, name, kind) for name, kind in layout])
    )


INSERTS = ("insert", "bootstrap-insert")


# Fact tables that are streams of inserts, with their typed layouts.
INSERT_FACT_TABLES = {
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "favor_info": FAVOR_INFO,
    "cart_info": CART_INFO,
    "order_refund_info": REFUND_INFO,
    "comment_info": COMMENT_INFO,
}


def typed_inserts(classified: DataFrame, tables: tuple = tuple(INSERT_FACT_TABLES), keep: tuple = ()) -> DataFrame:
    """Usable inserts of several fact tables in one pass, with the typed fields of all of them (``keep`` kept)."""
    kinds: dict[str, str] = {}
    for table in tables:
        for name, kind in INSERT_FACT_TABLES[table]:
            kinds.setdefault(name, kind)
    v = F.col("v")
    return (
        valid_changes(classified)
        .filter(F.col("source_table").isin(*tables) & J.text(v, "$.type").isin(*INSERTS))
        .select("msg_id", *keep, "source_table", *[_typed(v, name, kind) for name, kind in kinds.items()])
    )


def all_insert_facts(classified: DataFrame) -> DataFrame:
    """Every insert fact of every fact table in one pass: first message per (table, id).

    All fact tables share one shuffle (on table and id) instead of one each;
    ``facts_of`` then selects one table's rows and columns, and every such
    selection reuses the same exchange.
    """
    typed = typed_inserts(classified).filter(F.col("id").isNotNull())
    w = Window.partitionBy("source_table", "id").orderBy("msg_id")
    return typed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "msg_id")


def facts_of(all_facts: DataFrame, table: str) -> DataFrame:
    return all_facts.filter(F.col("source_table") == table).select(*[name for name, _ in INSERT_FACT_TABLES[table]])


def payment_facts(classified: DataFrame) -> DataFrame:
    """Payment callbacks: every update message of payment_info, keyed by msg_id."""
    return typed_changes(classified, "payment_info", ("update",), PAYMENT_INFO)
