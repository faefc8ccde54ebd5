"""Parquet tables of a warehouse folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; later projections and filters are pushed into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Warehouse:
    """Named access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table's DataFrame; one per name, so every use shares one scan plan."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    def app_log(self) -> DataFrame:
        return self.table("app_log")

    def db_changes(self) -> DataFrame:
        return self.table("db_changes")

    def rules(self) -> DataFrame:
        return self.table("table_process")
