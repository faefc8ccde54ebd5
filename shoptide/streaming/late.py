"""Totals of late rows that outlive a stream's progress reports and its restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shoptide.sources.sinks import path_exists


class LateRows(StreamingQueryListener):
    """Adds up the rows that stateful operators drop as late, batch by batch.

    A row that several operators of a query drop counts for each. Sessions keep only the newest progress reports of a query, so each report is
    counted when it comes. Totals belong to the query's id, which its checkpoint
    keeps over restarts. When a run ends, its total is written to ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._runs: dict[tuple[str, str], int] = {}
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        self._runs[str(event.id), str(event.runId)] = 0

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.id), str(event.progress.runId)
        self._runs[run] = self._runs.get(run, 0) + sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        run = str(event.id), str(event.runId)
        total = [(*run, self._runs.get(run, 0))]
        self.spark.createDataFrame(total, "query string, run string, rows long").coalesce(1).write.parquet(f"{self.folder}/part={uuid.uuid4().hex}")
        self._runs.pop(run, None)

    def total(self, query: StreamingQuery) -> int:
        """Late rows of all ended runs of a query and of the running one."""
        running = sum(rows for (name, _), rows in list(self._runs.items()) if name == str(query.id))
        if not path_exists(self.spark, self.folder):
            return running
        ended = self.spark.read.parquet(self.folder).filter(F.col("query") == str(query.id))
        return running + (ended.agg(F.sum("rows")).first()[0] or 0)
