"""The repair job: mended messages move from the quarantine table to the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.operators.cleaning import clean_from_classified
from salestream.operators.repair import repaired_sales
from salestream.plans.inputs import classified_messages
from salestream.settings import CLEAN_FIELDS
from salestream.streaming.workspace import exists, new_run_dir


def store_sales(classified: DataFrame, root: str) -> None:
    """The clean sales table and the quarantine table under ``root``, before any repair."""
    clean_from_classified(classified, keep=("partition", "offset", "reason")).write.parquet(f"{root}/clean/repair=0")
    rejected = classified.filter(F.col("reason").isNotNull())
    rejected.select("partition", "offset", "payload", "reason").write.parquet(f"{root}/quarantine/0")


def repair_quarantine(spark: SparkSession, root: str) -> int:
    """Move what can be mended to the clean sales table; returns the number of the repair.

    A repair reads the newest complete quarantine table, adds its rows to the clean table as a
    part of its own, and writes the next quarantine table last. If it stops half-way, the next
    one begins from the same quarantine and replaces that part, so no row is added twice.
    """
    last = 0
    while exists(spark, f"{root}/quarantine/{last + 1}/_SUCCESS"):
        last += 1
    rejected = spark.read.parquet(f"{root}/quarantine/{last}")
    part = f"{root}/clean/repair={last + 1}"
    repaired_sales(rejected).write.mode("overwrite").parquet(part)
    mended = spark.read.parquet(part).select("partition", "offset").distinct()
    rejected.join(mended, ["partition", "offset"], "left_anti").write.mode("overwrite").parquet(
        f"{root}/quarantine/{last + 1}")
    return last + 1


def repair_rejected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a repair adds to the clean sales table, with the check each had failed."""
    root = new_run_dir(spark, "repair")
    store_sales(classified_messages(spark, tables_dir), root)
    repair_quarantine(spark, root)
    clean = spark.read.parquet(f"{root}/clean")
    return clean.filter(F.col("repair") > 0).select("partition", "offset", "reason", *CLEAN_FIELDS)
