"""Connected components by alternating stars, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.staging import Stage


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` edges; the root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest. Edges never grow in number, and the rounds needed grow
    with the logarithm of the nodes. Rounds are written to the shared folder,
    so lineage stays short.
    """
    kept = Stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    state = None
    while True:
        pairs = kept.table
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("low"))
        large = both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        step = Stage(small.where("a <> b").distinct(), "stars")
        kept.drop()
        kept = step
        sums = kept.table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == state:
            break
        state = sums
    stars = kept.table
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
