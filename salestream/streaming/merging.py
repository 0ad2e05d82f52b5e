"""Tables of many small batch folders, merged into larger ones while the stream keeps writing.

A stream stores each batch of a table in a folder ``batch_id=<n>``. Once a period of batches is over,
its folders are written as one, and a commit names the range of batches that it replaces. Readers go
by the commits: they take the merged folders, and small folders only for batches after them. So
a merge that stopped before its commit never happened, and a batch repeated after its merge changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import groupby

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salestream.streaming.workspace import exists, folders, remove

COMMIT = "folder string, low long, high long"


class BatchTable:
    """The stored batches of one table at ``path``, whose rows have the columns of ``schema`` and a batch_id.

    ``period`` numbers the period of a batch; it must not fall as batch ids grow. With ``combine``, which
    must give the same result however rows are grouped beforehand, merges reduce the rows, and each
    merged folder takes up the one before it, so that the table holds one such folder.
    """

    def __init__(self, path: str, schema: str, period: Callable[[int], int],
                 combine: Callable[[DataFrame], DataFrame] | None = None):
        self.path, self.schema, self.period, self.combine = path, schema, period, combine
        self.merged_path, self.commits_path = f"{path}_merged", f"{path}_merges"
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def note_written(self, batch_ids: list[int]) -> None:
        """Tell which batches this process has stored; only their folders are removed after a merge."""
        self._made |= {f"{self.path}/batch_id={n}" for n in batch_ids}

    def merges(self, spark: SparkSession) -> list[Row]:
        """The commits that count, by range: those that no later merge has taken up."""
        if not exists(spark, self.commits_path):
            return []
        found = spark.read.schema(COMMIT).parquet(self.commits_path).collect()
        return sorted((x for x in found if not any(x.low >= y.low and x.high < y.high for y in found)), key=lambda x: x.low)

    def small_batches(self, spark: SparkSession, after: int | None) -> list[int]:
        names = folders(spark, self.path) if exists(spark, self.path) else []
        ids = sorted(int(name.split("=")[1]) for name in names if name.startswith("batch_id="))
        return [n for n in ids if after is None or n > after]

    def _rows(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        """The rows of small folders, which are listed one by one, so that others cost nothing."""
        if not batch_ids:
            return spark.createDataFrame([], f"{self.schema}, batch_id long")
        small = spark.read.schema(f"{self.schema}, batch_id long").option("basePath", self.path)
        return small.parquet(*(f"{self.path}/batch_id={n}" for n in batch_ids))

    def _merged_rows(self, spark: SparkSession, merges: list[Row]) -> DataFrame:
        return spark.read.schema(f"{self.schema}, batch_id long").parquet(*(f"{self.merged_path}/{x.folder}" for x in merges))

    def _commit(self, spark: SparkSession, folder: str, low: int, high: int) -> None:
        """From here on readers take the merged folder; the commit is one file, so it is there or not."""
        commit = pa.table({"folder": [folder], "low": [low], "high": [high]})
        spark.createDataFrame(commit).coalesce(1).write.mode("append").parquet(self.commits_path)

    def merge(self, spark: SparkSession, stored: int) -> None:
        """Merge every period before that of batch ``stored``, up to which all batches are complete.

        Small folders go one merge later, since somebody may still read them.
        """
        merges = self.merges(spark)
        ids = [n for n in self.small_batches(spark, merges[-1].high if merges else None)
               if n <= stored and self.period(n) < self.period(stored)]
        if not ids:
            return
        for folder in self._replaced:
            remove(spark, folder)
        self._replaced = []
        for own in [ids] if self.combine else [list(x) for _, x in groupby(ids, self.period)]:
            rows, low = self._rows(spark, own), own[0]
            if self.combine:
                if merges:
                    rows, low = rows.unionByName(self._merged_rows(spark, merges)), merges[0].low
                rows = self.combine(rows)
            folder = f"{low}-{own[-1]}-{uuid.uuid4().hex[:8]}"
            rows.hint("rebalance").write.parquet(f"{self.merged_path}/{folder}")
            self._commit(spark, folder, low, own[-1])
            self._made.add(f"{self.merged_path}/{folder}")
            old = [f"{self.merged_path}/{x.folder}" for x in merges if self.combine]
            self._replaced += [x for x in (*old, *(f"{self.path}/batch_id={n}" for n in own)) if x in self._made]

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows with batch_id and ``merged`` (whether they lie in a merged folder), or what ``combine`` makes of them.

        The commits are read again after the folders are listed; if a merge ended between, its result is taken.
        """
        merges = self.merges(spark)
        while True:
            rows = self._rows(spark, self.small_batches(spark, merges[-1].high if merges else None)).withColumn("merged", F.lit(False))
            if merges:
                rows = rows.unionByName(self._merged_rows(spark, merges).withColumn("merged", F.lit(True)))
            now = self.merges(spark)
            if now == merges:
                return self.combine(rows.drop("merged")) if self.combine else rows
            merges = now


class BackgroundMerges:
    """Merges tables in a thread of its own, after a stream has told which batches it stored."""

    def __init__(self, tables: list[BatchTable]):
        self.tables = tables
        self._pool = ThreadPoolExecutor(1)
        self._running: Future | None = None
        self._stored = -1

    def __call__(self, spark: SparkSession, batch_ids: list[int]) -> None:
        """Start a merge unless one is running; a failed one raises here, which stops the stream until its restart."""
        self._stored = max(self._stored, *batch_ids)
        for table in self.tables:
            table.note_written(batch_ids)
        if self._running is None or self._running.done():
            self.wait()
            self._running = self._pool.submit(inheritable_thread_target(spark)(self._merge), spark, self._stored)

    def _merge(self, spark: SparkSession, stored: int) -> None:
        for table in self.tables:
            table.merge(spark, stored)

    def wait(self) -> None:
        if self._running is not None:
            self._running.result()

    def finish(self, spark: SparkSession) -> None:
        """Merge what the running merge began too early for."""
        self.wait()
        self._merge(spark, self._stored)
