"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salestream.streaming.workspace import new_run_dir


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` under the shared folder and read them back: lineage ends there and lost executors cost nothing.

    The folder stays until whoever owns the shared root cleans it, since the result is read lazily.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
