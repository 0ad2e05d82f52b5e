"""Bounded samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, column: str, n: int) -> DataFrame:
    """The rows with the ``n`` smallest different hashes of ``column``, one for each hash.

    Only hashes are ranked, so no task sends more than ``n`` numbers to the driver.
    """
    hashed = rows.withColumn("sampling_hash", F.xxhash64(column))
    last = hashed.select("sampling_hash").distinct().orderBy("sampling_hash").limit(n).agg(F.max("sampling_hash")).first()[0]
    own = hashed.where(F.col("sampling_hash") <= F.lit(last))
    picked = own.groupBy("sampling_hash").agg(F.min(F.struct(*rows.columns)).alias("row"))
    return picked.orderBy("sampling_hash").select("row.*")
