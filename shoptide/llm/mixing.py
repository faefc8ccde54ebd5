"""Mixing sources to target weights.

Each source has a weight and a share of a token budget. A source whose share
would need more than ``max_repeat`` passes over its documents stops there, and
the rest of its share goes to the others by weight. A document is then emitted
``floor(rate)`` times, plus once more when a hash of its id falls under the
fraction of the rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table, word_count

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEAT = 2
SEED = 20240601


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeat: float = MAX_REPEAT
) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``, one row per document. Sources take
    the weights in turn, in code point order with null last, and together
    ``budget`` times all sizes. Sources without words get target 0. The two
    windows run over one row per source, after the sums.

    The level up to which sources are filled solves
    ``sum(min(cap, level * weight)) = budget``. For any split of the sources
    into capped and open ones the linear form of that sum is an upper bound of
    it, so the largest level over all splits is the solution.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.select(
        "source",
        "source_size",
        place.alias("place"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeat))).alias("cap"),
    )
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    capped_before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(budget)) - capped_before) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often a document is taken: the whole part of the rate, and one more with probability of its fraction.

    The draw is a hash of the key, so reruns and lost tasks give the same copies.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``row`` (all columns of the document), ``source_size``, ``target`` and ``copies``.

    The document's columns travel as one struct, so none can clash. Documents
    of a source without words are taken zero times. ``targets`` should be a
    written table: its size then decides between a broadcast and a shuffle
    join, and adaptive execution can split a hot source in the latter.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = packed.join(targets, F.col("row").getField(source).eqNullSafe(targets["source"]), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return joined.select("row", "source_size", "target", copies(rate, F.col("row").getField(key)).alias("copies"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with the columns it had."""
    targets = staged(source_targets(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))), "mix-targets")
    return (
        with_copies(docs, targets, key, source)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )


def mixed_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken, copies``; a null text has size 0.
    Texts are read once; the rest works on their sizes.
    """
    docs = read_table(spark, base_dir, "documents")
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes), "mix-targets")
    return with_copies(sizes, targets).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"), "copies"
    )
