"""Message de-duplication for the landed topics.

A topic table holds ``msg_id, msg_time, payload``.  Redelivered copies share a
``msg_id``; producer retries repeat a payload under a new ``msg_id``.  One
message per distinct payload text survives, at its smallest ``msg_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, whatever later filters read; works on streams too.

    They are made inside a one-element ``inline``: the optimizer cannot push
    filters on them beneath a generator, so it never copies their expressions
    into each filter and column that names them.  Columns that a job may not
    need do not belong here, as a generator's columns are made in any case.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def with_parsed(messages: DataFrame, parsed: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Add columns made from the payload, for example its JSON parse, once per message.

    ``parsed`` maps their names to functions of the payload column.
    """
    return with_columns_once(messages, {name: fn(F.col("payload")) for name, fn in parsed.items()})


def distinct_messages(raw: DataFrame, parsed: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per distinct payload text: its smallest msg_id and that row's msg_time.

    A single hash aggregate on the payload; partial aggregation before the
    shuffle collapses copies map-side, so a payload repeated many times (for
    example empty lines) does not create a hot reducer.

    ``parsed`` is as in ``with_parsed`` and evaluated after the shuffle, once per
    distinct message.
    """
    msgs = raw.groupBy("payload").agg(
        F.min("msg_id").alias("msg_id"),
        F.min_by("msg_time", "msg_id").alias("msg_time"),
    ).select("msg_id", "msg_time", "payload")
    return with_parsed(msgs, parsed) if parsed else msgs


def distinct_msg_ids(raw: DataFrame) -> DataFrame:
    """One row per msg_id (copies of one message are identical rows)."""
    return raw.dropDuplicates(["msg_id"])
