"""Stored tables in parts, of which single ones can be rewritten.

The rows lie in part folders. Every change stores its new parts beside the old ones and then, as one file, the
list of parts that count from there on. Readers go by the latest list, so a change that stops half-way never
happened, and no row is missing or there twice. A table takes one change at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salestream.streaming.workspace import exists, folders, remove

LISTED = "version long, place string"
PLACE = "(rows-[0-9a-f]+/part=([0-9]+))/"


class PartTable:
    """A table at ``path`` whose rows have the columns of ``schema``."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path.rstrip("/"), schema
        self._made: set[str] = set()

    def _latest(self, spark: SparkSession) -> tuple[int, set[str]]:
        """The number of the latest list and the places of its parts; the list of an empty table has one null place."""
        if not exists(spark, f"{self.path}/lists"):
            return 0, set()
        rows = spark.read.schema(LISTED).parquet(f"{self.path}/lists").collect()
        version = max((r.version for r in rows), default=0)
        return version, {r.place for r in rows if r.version == version and r.place is not None}

    def _commit(self, spark: SparkSession, version: int, places: set[str]) -> None:
        """From here on readers take these parts."""
        rows = sorted(places) or [None]
        listed = pa.table({"version": pa.array([version] * len(rows), pa.int64()), "place": pa.array(rows, pa.string())})
        spark.createDataFrame(listed).coalesce(1).write.mode("append").parquet(f"{self.path}/lists")

    def _scan(self, spark: SparkSession, places: set[str]) -> DataFrame:
        if not places:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.path}/{x}" for x in sorted(places)))

    def _write(self, rows: DataFrame) -> set[str]:
        """Store rows by their column ``part``; large parts are written by several tasks."""
        folder = f"rows-{uuid.uuid4().hex}"
        self._made.add(folder)
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{folder}")
        return {f"{folder}/{x}" for x in folders(rows.sparkSession, f"{self.path}/{folder}") if x.startswith("part=")}

    def append(self, rows: DataFrame, part: Column) -> None:
        """Add rows, each to the part whose number ``part`` gives."""
        spark = rows.sparkSession
        version, places = self._latest(spark)
        self._commit(spark, version + 1, places | self._write(rows.withColumn("part", part)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark, self._latest(spark)[1])

    def rewrite(self, spark: SparkSession, affected: Column, change: Callable[[DataFrame], DataFrame]) -> int:
        """Put the parts with an ``affected`` row through ``change``, which keeps the column ``part``; returns their number."""
        version, places = self._latest(spark)
        if not places:
            return 0
        path = F.col("_metadata.file_path")
        found = self._scan(spark, places).where(affected).select(F.regexp_extract(path, PLACE, 1)).distinct().collect()
        old = {r[0] for r in found}
        if old:
            rows = self._scan(spark, old).withColumn("part", F.regexp_extract(path, PLACE, 2).cast("int"))
            self._commit(spark, version + 1, (places - old) | self._write(change(rows)))
        return len(old)

    def clear_replaced(self, spark: SparkSession) -> list[str]:
        """Delete the parts that no longer count, and whatever a stopped change left, if this object wrote them.

        Those of earlier runs are returned instead, for the owner of the storage to delete.
        """
        _, places = self._latest(spark)
        left = []
        for folder in (x for x in folders(spark, self.path) if x.startswith("rows-")):
            inside = {f"{folder}/{x}" for x in folders(spark, f"{self.path}/{folder}")}
            for place in sorted(inside - places) if inside & places else [folder]:
                if folder in self._made:
                    remove(spark, f"{self.path}/{place}")
                else:
                    left.append(f"{self.path}/{place}")
        return left
