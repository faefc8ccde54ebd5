"""Landing topic tables as file streams, and run folders for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.session import checkpoint_dir
from shoptide.sources.sinks import path_exists

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

#: Messages that one task lands; a chunk with more is written as several files at once.
MESSAGES_PER_FILE = 250_000


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shoptide/{job}/{uuid.uuid4().hex}"


def land_chunks(topic: DataFrame, folder: str, chunks: int) -> Iterator[str]:
    """Land a topic table in chunks of consecutive messages, oldest first; yields its path after each.

    Chunks hold about equally many messages, however uneven their ids are, in
    equally many files each, as streams read files in the order of their times
    and take a chunk's files at once. The path matches what has landed so far,
    so a query that is started again after each chunk meets the topic as it grows.
    """
    rows = topic.select("msg_id", F.col("msg_time").cast("timestamp").alias("msg_time"), "payload")
    ids = F.percentile_approx("msg_id", [i / chunks for i in range(1, chunks)] or [0.5], 10_000)
    cuts, total = rows.agg(ids, F.count(F.lit(1))).first()
    cuts, files = cuts or [], max(1, -(-total // (chunks * MESSAGES_PER_FILE)))
    edges = [None, *sorted(set(cuts[: chunks - 1])), None]
    for i, (after, upto) in enumerate(zip(edges[:-1], edges[1:])):
        part = rows if after is None else rows.filter(F.col("msg_id") > after)
        part = part if upto is None else part.filter(F.col("msg_id") <= upto)
        part = part.coalesce(1) if files == 1 else part.repartition(files)
        part.sortWithinPartitions("msg_id").write.mode("overwrite").parquet(f"{folder.rstrip('/')}/chunk_{i:05d}")
        yield f"{folder.rstrip('/')}/*"


def land_topic(topic: DataFrame, folder: str, files: int = 8) -> str:
    """Land a topic table as ``files`` chunks of consecutive messages, oldest first.

    Replaying the returned path feeds the topic in arrival order, as a message
    queue would. This is a replay aid for backfills and tests, not an ingestion
    path.
    """
    return list(land_chunks(topic, folder, files))[-1]


def declare_result(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """Keep the columns of a stream's result beside it, for readers that come before its first row."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}.columns")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """What a stream has written so far: an empty table when that is nothing."""
    return spark.read.parquet(path if path_exists(spark, path) else f"{path.rstrip('/')}.columns")


def files_per_chunk(spark: SparkSession, folder: str) -> int:
    """How many files each chunk of a topic that ``land_chunks`` landed has; 1 for other topics."""
    first = f"{folder.removesuffix('/*')}/chunk_00000"
    return len(spark.read.parquet(first).inputFiles()) if folder.endswith("/*") and path_exists(spark, first) else 1


def read_topic(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, spread by payload: all tasks parse, and copies of a message already lie together.

    A batch takes one chunk of a landed topic, unless ``files_per_trigger`` says otherwise.
    """
    files_per_trigger = files_per_trigger or files_per_chunk(spark, folder)
    topic = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    return topic.repartition("payload")


def start_query(spark: SparkSession, writer: DataStreamWriter, available_now: bool, idle_batches: bool = True) -> StreamingQuery:
    """Start a query with at most one state partition per core.

    Every batch loads and commits one state store per partition and stateful
    step, so more partitions than cores only add files. A query keeps the
    number that it first started with.

    Without ``idle_batches`` no batch runs without new input. That suits queries
    that write every row in the batch it arrives in, as such a batch would only
    tidy their state.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, 1))),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
