"""Parallelism guard for narrow inputs.

A topic copy stored as one large Parquet row group scans as a single task, and
every row-wise step after it (UTF-8 repair, JSON parsing, typing) would then run
on one core. When a scan yields fewer partitions than the cluster has cores, the
rows are spread round-robin first. A wide scan (the normal case for large
inputs) is left alone, so no extra shuffle appears at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_narrow(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
