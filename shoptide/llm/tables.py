"""Input tables of the corpus jobs: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are runs of anything but the space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one fold, by the CRC-32 of its id's text (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, per_label: int) -> DataFrame:
    """``key, label, text`` of at most ``per_label`` documents per label, picked by a hash of the key.

    ``labels`` has ``key`` and ``label``. Ids are picked first, in 64 slices per
    label and then over the slices, so no text moves for documents that are not
    picked. A slice gives four times its fair share and 64 more: the few that are
    wanted of all slices never come from one, and Spark drops the rest of the ids
    before it moves them. The picked ids are few by construction and so are broadcast.
    """
    place = F.xxhash64(key)
    sliced = Window.partitionBy(label, F.pmod(place, F.lit(64))).orderBy(place, key)
    whole = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    picked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label)
    for window, most in ((sliced, per_label // 16 + 64), (whole, per_label)):
        picked = picked.withColumn("sample_place", F.row_number().over(window)).where(F.col("sample_place") <= most).drop("sample_place")
    return docs.select(key, text).join(F.broadcast(picked), key)
