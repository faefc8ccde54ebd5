"""The corpus pipeline: from raw documents to token files of the training mix.

``STAGES`` names the steps. Each takes the session, the documents that the step
before kept, and the folder of the input tables (``labels``, ``benchmark``), and
returns a DataFrame. ``run`` writes each step's result and reads it again, so a
lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import forest, mixing, neighbours, tiling, tokenfiles
from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = neighbours.quality_model(docs, read_table(spark, sf_dir, "labels"))
    score = "quality_score".ljust(max(map(len, docs.columns)) + 1, "_")  # longer than any column's name, so it replaces none
    return neighbours.with_score(docs, model, score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return forest.first_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return tiling.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix: place, size and checksum of every document in them."""
    return tokenfiles.token_files(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
