"""Queries over the CSV export files: scan, encode, clean and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.operators.cleaning import classify_records, clean_columns
from salestream.plans.inputs import read_table
from salestream.plans.parallelism import spread_narrow
from salestream.sources.csv_files import csv_records, encode_records
from salestream.streaming.workspace import stored


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_narrow(read_table(spark, tables_dir, "csv_exports"))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record as file_name, record_no and 14 text fields."""
    return csv_records(export_files(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record as the JSON message bytes the producer publishes."""
    return encode_records(export_files(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_records(csv_scan(spark, tables_dir))


def csv_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales from the export records, with the typing and checks of the topic job."""
    return _classified(spark, tables_dir).filter(F.col("reason").isNull()).select(
        "file_name", "record_no", *clean_columns())


def csv_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of export records that do not become clean rows, with the first failed check."""
    rejected = _classified(spark, tables_dir).filter(F.col("reason").isNotNull())
    return stored(rejected.select("file_name", "record_no", "reason"), "csv_quarantine")
