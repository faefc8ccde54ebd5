"""Dimension tables: snapshots as text cells, upserts from routed changes, typed views.

A dimension row is a map of column -> text.  State is rebuilt set-wise:
snapshot cells and change cells are unioned, cells older than the row's last
delete are dropped, and per (table, key, column) the value with the largest
msg_id wins.  Every step is a hash aggregate or join on the row key, so no
row's history is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptide.config import DEFAULT_CLOCK, Clock
from shoptide.functions.time import business_day, timestamp_to_text


def _as_text(df: DataFrame, name: str, clock: Clock) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_to_text(c.cast("timestamp"), clock)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.DecimalType):
        return c.cast(T.DecimalType(38, 2)).cast("string")
    return c.cast("string")


def snapshot_map(df: DataFrame, source_table: str, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """One row per snapshot row: ``source_table`` and a map of every column as text."""
    pairs = []
    for name in df.columns:
        pairs += [F.lit(name), _as_text(df, name, clock)]
    return df.select(F.lit(source_table).alias("source_table"), F.create_map(*pairs).alias("m"))


def snapshot_rows(snapshot_maps: DataFrame, insert_rules: DataFrame) -> DataFrame:
    """Snapshot rows as (dim_table, pk, data), keeping the insert rule's trimmed columns."""
    rules = insert_rules.select(
        "source_table",
        F.col("sink_table").alias("dim_table"),
        F.col("sink_pk").alias("pk_col"),
        F.filter(F.transform(F.split(F.col("sink_columns"), ","), lambda c: F.trim(c)), lambda c: c != "").alias("cols"),
    )
    joined = snapshot_maps.join(rules, on="source_table", how="inner")
    kept = F.when(F.coalesce(F.size("cols"), F.lit(0)) <= 0, F.col("m")).otherwise(
        F.map_filter("m", lambda k, _v: F.array_contains(F.col("cols"), k))
    )
    return joined.select(
        "dim_table", F.try_element_at(F.col("m"), F.col("pk_col")).alias("pk"), kept.alias("data")
    ).filter(F.col("pk").isNotNull())


def snapshot_cells(rows: DataFrame) -> DataFrame:
    """Snapshot rows as (dim_table, pk, msg_id, k, v) cells, older than every change."""
    return rows.select("dim_table", "pk", F.lit(-1).cast("bigint").alias("msg_id"), F.explode("data").alias("k", "v"))


def upsert_state(events: DataFrame, base_cells: DataFrame | None = None) -> DataFrame:
    """Current rows after applying changes in msg_id order.

    ``events``: ``dim_table, pk, msg_id, operate_type, data`` (pk not null).
    ``base_cells``: optional snapshot cells ``dim_table, pk, msg_id, k, v``
    with msg_id below every change.  Inserts and updates set each key they
    carry (null included) and keep the others; a delete removes the row, so
    only cells newer than the last delete survive.  Returns ``dim_table, pk,
    attrs`` for rows that still exist.
    """
    deletes = (
        events.filter(F.col("operate_type") == "delete")
        .groupBy("dim_table", "pk")
        .agg(F.max("msg_id").alias("_del"))
    )
    cells = events.filter(F.col("operate_type") != "delete").select(
        "dim_table", "pk", "msg_id", F.explode("data").alias("k", "v")
    )
    if base_cells is not None:
        cells = cells.unionByName(base_cells.select("dim_table", "pk", "msg_id", "k", "v"))
    alive = cells.join(deletes, on=["dim_table", "pk"], how="left").filter(
        F.col("_del").isNull() | (F.col("msg_id") > F.col("_del"))
    )
    latest = alive.groupBy("dim_table", "pk", "k").agg(F.max_by("v", "msg_id").alias("v"))
    return latest.groupBy("dim_table", "pk").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("attrs")
    )


ROW_KEY = ["dim_table", "pk"]
#: Rows as stored: each column's value with the change that set it, and the change that last deleted the row.
STORED_ROWS = "dim_table string, pk string, deleted bigint, cells map<string,struct<msg_id:bigint,v:string>>"


def merge_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored rows (``STORED_ROWS``) after more changes, with the meaning of ``upsert_state``.

    Every value carries the msg_id that set it and the larger one wins, so
    changes may come in any order and in any number of batches, and a batch
    that comes again changes nothing. A deleted row stays without cells.
    """
    deletes = F.when(F.col("operate_type") == "delete", F.col("msg_id"))
    rows = stored.select(*ROW_KEY, "deleted").unionByName(events.select(*ROW_KEY, deletes.alias("deleted")))
    rows = rows.groupBy(*ROW_KEY).agg(F.max("deleted").alias("deleted"))
    set_before = stored.select(*ROW_KEY, F.explode("cells").alias("k", "c")).select(*ROW_KEY, "k", "c.msg_id", "c.v")
    set_now = events.filter(F.col("operate_type") != "delete").select(*ROW_KEY, "msg_id", F.explode("data").alias("k", "v"))
    latest = set_before.unionByName(set_now).groupBy(*ROW_KEY, "k").agg(F.max_by(F.struct("msg_id", "v"), "msg_id").alias("c"))
    cells = latest.groupBy(*ROW_KEY).agg(F.map_from_entries(F.collect_list(F.struct("k", "c"))).alias("cells"))
    alive = F.map_filter("cells", lambda _k, c: F.col("deleted").isNull() | (c["msg_id"] > F.col("deleted")))
    return rows.join(cells, ROW_KEY, "left").select(*ROW_KEY, "deleted", alive.alias("cells"))


def stored_state(stored: DataFrame) -> DataFrame:
    """The rows that exist: ``dim_table, pk, attrs``."""
    return stored.filter(F.size("cells") > 0).select(*ROW_KEY, F.transform_values("cells", lambda _k, c: c["v"]).alias("attrs"))


def snapshot_events(rows: DataFrame) -> DataFrame:
    """Snapshot rows as inserts older than every change."""
    return rows.select(*ROW_KEY, F.lit(-1).cast("bigint").alias("msg_id"), F.lit("insert").alias("operate_type"), "data")


def typed(rows: DataFrame, dim_table: str, **types: str) -> DataFrame:
    """One dimension table with typed columns; values that don't convert are null."""
    value = {name: F.try_element_at("attrs", F.lit(name)) for name in types}
    return rows.filter(F.col("dim_table") == dim_table).select(*[value[name].try_cast(kind).alias(name) for name, kind in types.items()])


def with_declared_columns(rows: DataFrame, provision: DataFrame) -> DataFrame:
    """Give each row every declared column of its table (missing ones map to null)."""
    decl = provision.select(F.col("dim_table"), F.col("columns").alias("_decl"))
    joined = rows.join(decl, on="dim_table", how="left")
    keys = F.array_distinct(F.concat(F.coalesce(F.col("_decl"), F.array().cast("array<string>")), F.map_keys("attrs")))
    full = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(F.col("attrs"), k)))
    return joined.select(*[full.alias(c) if c == "attrs" else c for c in rows.columns])


def routed_dim_events(routed: DataFrame) -> DataFrame:
    """Routed dimension changes keyed by their rule's key column; keyless ones drop."""
    return _dim_changes(routed).filter(F.col("pk").isNotNull())


def _dim_changes(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("kind") == "dim").select(
        F.col("sink_table").alias("dim_table"),
        F.try_element_at(F.col("data"), F.col("sink_pk")).alias("pk"),
        "msg_id",
        "msg_time",
        "operate_type",
        "data",
    )


def changes_audit(routed: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Per arrival day and dimension table: inserts, updates, deletes, and changes without a key."""
    changes = _dim_changes(routed).filter(F.col("operate_type").isin("insert", "update", "delete"))
    day = business_day(F.unix_millis(F.col("msg_time").cast("timestamp")), clock)

    def keyed(operation: str) -> F.Column:
        return F.count(F.when(F.col("pk").isNotNull() & (F.col("operate_type") == operation), 1)).alias(f"{operation}s")

    return changes.groupBy(day.alias("day"), "dim_table").agg(
        keyed("insert"), keyed("update"), keyed("delete"), F.count(F.when(F.col("pk").isNull(), 1)).alias("keyless")
    )


def history(events: DataFrame, snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every version of each dimension row with the changes that began and ended it.

    ``events`` are keyed changes (``routed_dim_events``), ``snapshots`` the rows
    before them (``snapshot_rows``) and ``columns`` all column names that either
    holds.  A running window over each row's changes keeps the last value of
    every column, so a row with many changes is never held as a whole.  A
    version begins where the row appears or a value differs from the one
    before; columns never set count as null.
    """
    before = snapshots.select(
        "dim_table", "pk", F.lit(-1).cast("bigint").alias("msg_id"), F.lit(None).cast("timestamp").alias("msg_time"),
        F.lit("insert").alias("operate_type"), "data",
    )
    changes = events.withColumn("msg_time", F.col("msg_time").cast("timestamp")).unionByName(before)
    row = Window.partitionBy("dim_table", "pk").orderBy("msg_id")
    deleted = F.col("operate_type") == "delete"
    # A delete closes a life of the row; what is set later starts from nothing.
    lives = changes.withColumn(
        "_life", F.coalesce(F.count(F.when(deleted, 1)).over(row.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    life = Window.partitionBy("dim_table", "pk", "_life").orderBy("msg_id")
    so_far = life.rowsBetween(Window.unboundedPreceding, 0)
    # A struct tells a value set to null from a column not set.
    cells = [
        F.struct(
            F.lit(name).alias("k"),
            F.last(
                F.when(F.map_contains_key("data", name), F.struct(F.try_element_at("data", F.lit(name)).alias("v"))),
                ignorenulls=True,
            ).over(so_far).alias("c"),
        )
        for name in columns
    ]
    states = lives.withColumn("_cells", F.array(*cells)).withColumn("_values", F.transform("_cells", lambda x: x["c"]["v"]))
    begins = ~deleted & (F.lag("msg_id").over(life).isNull() | (F.col("_values") != F.lag("_values").over(life)))
    edges = states.withColumn("_begins", begins).filter(F.col("_begins") | deleted)
    versions = edges.select(
        "dim_table", "pk", "_begins",
        F.count(F.when(F.col("_begins"), 1)).over(row.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.map_from_entries(
            F.transform(F.filter("_cells", lambda x: x["c"].isNotNull()), lambda x: F.struct(x["k"], x["c"]["v"]))
        ).alias("attrs"),
        F.when(F.col("msg_id") >= 0, F.col("msg_id")).alias("from_msg"),
        F.col("msg_time").alias("valid_from"),
        F.lead("msg_id").over(row).alias("to_msg"),
        F.lead("msg_time").over(row).alias("valid_to"),
    )
    return versions.filter("_begins").drop("_begins")


HISTORY_COLUMNS = ("dim_table", "pk", "version", "attrs", "from_msg", "valid_from", "to_msg", "valid_to")
#: Versions as stored; a row's newest version also holds the last change that the row has taken in.
STORED_HISTORY = (
    "dim_table string, pk string, version int, attrs map<string,string>, from_msg bigint, valid_from timestamp, "
    "to_msg bigint, valid_to timestamp, seen bigint"
)


def merge_history(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored versions (``STORED_HISTORY``) after more changes, with the meaning of ``history``.

    A row goes on from its newest version. Changes up to the last one that the
    row has taken in are skipped, so a batch that comes again changes nothing;
    batches must come in order of msg_id.
    """
    newest = stored.filter(F.col("seen").isNotNull())
    last = newest.select(*ROW_KEY, *[F.col(c).alias(f"_{c}") for c in ("version", "from_msg", "valid_from", "to_msg", "seen")])
    fresh = events.join(last.select(*ROW_KEY, "_seen"), ROW_KEY, "left").filter(F.col("_seen").isNull() | (F.col("msg_id") > F.col("_seen")))
    fresh = fresh.drop("_seen")
    seen = fresh.groupBy(*ROW_KEY).agg(F.max("msg_id").alias("seen"))
    open_rows = newest.filter("to_msg is null").join(seen.select(*ROW_KEY), ROW_KEY, "left_semi").select(*ROW_KEY, F.col("attrs").alias("data"))
    names = fresh.select("data").unionByName(open_rows.select("data")).select(F.explode(F.map_keys("data")).alias("k")).distinct()
    columns = sorted(r["k"] for r in names.collect())  # those of the dimension tables: a few dozen strings
    if not columns:
        return stored
    found = history(fresh, open_rows, columns).join(last, ROW_KEY, "left").join(seen, ROW_KEY)
    goes_on = F.col("_version").isNotNull() & F.col("_to_msg").isNull()
    first = goes_on & (F.col("version") == 1)
    number = F.col("version") + F.coalesce("_version", F.lit(0)) - goes_on.cast("int")
    added = found.select(
        *ROW_KEY, number.alias("version"), "attrs",
        F.when(first, F.col("_from_msg")).otherwise(F.col("from_msg")).alias("from_msg"),
        F.when(first, F.col("_valid_from")).otherwise(F.col("valid_from")).alias("valid_from"),
        "to_msg", "valid_to",
        F.when(F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(F.desc("version"))) == 1, F.col("seen")).alias("seen"),
    )
    # A version that was open goes on in the added ones; a closed one stays and is no longer the newest.
    changed = added.select(*ROW_KEY, F.lit(True).alias("_changed")).distinct()
    kept = stored.join(changed, ROW_KEY, "left").filter(F.col("_changed").isNull() | F.col("seen").isNull() | F.col("to_msg").isNotNull())
    return kept.withColumn("seen", F.when(F.col("_changed").isNull(), F.col("seen"))).drop("_changed").unionByName(added)


def first_versions(rows: DataFrame) -> DataFrame:
    """Snapshot rows as the first stored version of each row."""
    return rows.selectExpr(
        *ROW_KEY, "1 AS version", "data AS attrs", "CAST(NULL AS bigint) AS from_msg", "CAST(NULL AS timestamp) AS valid_from",
        "CAST(NULL AS bigint) AS to_msg", "CAST(NULL AS timestamp) AS valid_to", "CAST(-1 AS bigint) AS seen",
    )


def typed_sku(rows: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return rows.select(
        F.col("pk").try_cast("bigint").alias("id"),
        F.try_element_at(a, F.lit("spu_id")).try_cast("bigint").alias("spu_id"),
        F.try_element_at(a, F.lit("tm_id")).try_cast("bigint").alias("tm_id"),
        F.try_element_at(a, F.lit("category3_id")).try_cast("bigint").alias("category3_id"),
        F.try_element_at(a, F.lit("price")).try_cast("decimal(10,2)").alias("price"),
        F.try_element_at(a, F.lit("sku_name")).alias("sku_name"),
    )


def typed_user(rows: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return rows.select(
        F.col("pk").try_cast("bigint").alias("id"),
        F.try_element_at(a, F.lit("login_name")).alias("login_name"),
        F.try_element_at(a, F.lit("name")).alias("name"),
        F.try_element_at(a, F.lit("user_level")).alias("user_level"),
        F.try_element_at(a, F.lit("gender")).alias("gender"),
        F.try_to_date(F.try_element_at(a, F.lit("birthday")), "yyyy-MM-dd").alias("birthday"),
    )


def typed_order(rows: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return rows.select(
        F.col("pk").try_cast("bigint").alias("id"),
        F.try_element_at(a, F.lit("user_id")).try_cast("bigint").alias("user_id"),
        F.try_element_at(a, F.lit("province_id")).try_cast("bigint").alias("province_id"),
        F.try_element_at(a, F.lit("order_status")).alias("order_status"),
        F.try_element_at(a, F.lit("total_amount")).try_cast("decimal(16,2)").alias("total_amount"),
        F.try_element_at(a, F.lit("create_time")).alias("create_time"),
        F.try_element_at(a, F.lit("operate_time")).alias("operate_time"),
    )


# Lookup helpers ---------------------------------------------------------


def product_dimension(sku: DataFrame, spu: DataFrame, trademark: DataFrame, category3: DataFrame) -> DataFrame:
    """SKU attributes pre-joined with SPU, trademark and category names (one row per SKU).

    All four tables are small and fixed; joining them once keeps the fact side
    to a single lookup join.
    """
    return (
        sku.select(
            F.col("id").alias("sku_id"),
            F.col("sku_name").alias("dim_sku_name"),
            F.col("price").cast("decimal(16,2)").alias("sku_price"),
            "spu_id",
            "tm_id",
            "category3_id",
        )
        .join(spu.select(F.col("id").alias("spu_id"), "spu_name", F.lit(True).alias("_spu_hit")), "spu_id", "left")
        .join(trademark.select(F.col("id").alias("tm_id"), "tm_name", F.lit(True).alias("_tm_hit")), "tm_id", "left")
        .join(
            category3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), F.lit(True).alias("_c3_hit")),
            "category3_id",
            "left",
        )
        .withColumn("_sku_hit", F.lit(True))
    )
