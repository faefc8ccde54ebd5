"""Intermediate tables and files in the shared folder of the session.

Everything written here lies under ``spark.checkpoint.dir``, which the driver
and all executors see, so a lost executor never takes a finished step with it.
Folders are removed when the Python process that made them ends; results are
lazy and may read them until then.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from shoptide.session import checkpoint_dir


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file that all machines share."""
    return pafs.FileSystem.from_uri(uri)


def remove_made(uri: str) -> None:
    """Delete a folder that this process made with ``new_folder``."""
    if uri in _MADE:
        _MADE.remove(uri)
        store, path = open_store(uri)
        if store.get_file_info(path).type == pafs.FileType.Directory:
            store.delete_dir(path)


_MADE: set[str] = set()


@atexit.register
def _remove_all() -> None:
    for uri in list(_MADE):
        remove_made(uri)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder."""
    uri = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    store, path = open_store(uri)
    store.create_dir(path, recursive=True)
    _MADE.add(uri)
    return uri


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs inside free their shuffle files when they end, not when the session lets go of their plans."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Stage:
    """A written table: ``table`` reads it, ``drop`` frees its disk early."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.uri = new_folder(df.sparkSession, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.uri)
        self.table = df.sparkSession.read.schema(df.schema).parquet(self.uri)

    def drop(self) -> None:
        remove_made(self.uri)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: cuts lineage and gives the planner its true size."""
    return Stage(df, name).table


def file_names(uri: str) -> Iterator[str]:
    store, path = open_store(uri)
    for info in store.get_file_info(pafs.FileSelector(path)):
        if info.type == pafs.FileType.File:
            yield info.base_name
