"""Shared inputs of the query plans: the topic, its clean rows and daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.batches import day_batch
from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.operators.ordering import materialize
from salestream.plans.parallelism import spread_narrow
from salestream.sources.topic import payload_positions, read_topic_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message: partition, offset, timestamp, payload (decoded text)."""
    return payload_positions(spread_narrow(read_topic_table(spark, table_path(tables_dir, "sale_messages"))))


def classified_messages(spark: SparkSession, tables_dir: str, keep_payload: bool = True) -> DataFrame:
    """Every message with clean and typed fields, ``reason`` and its daily ``batch_id``."""
    payloads = topic_payloads(spark, tables_dir).withColumn("batch_id", day_batch(F.col("timestamp")))
    return classify_messages(payloads, extra=("batch_id",), keep_payload=keep_payload)


def clean_rows(spark: SparkSession, tables_dir: str, with_batch: bool = False) -> DataFrame:
    """Clean sales rows of the whole topic (partition, offset, [batch_id,] 15 clean columns)."""
    payloads = topic_payloads(spark, tables_dir)
    extra: tuple[str, ...] = ()
    if with_batch:
        payloads = payloads.withColumn("batch_id", day_batch(F.col("timestamp")))
        extra = ("batch_id",)
    classified = classify_messages(payloads, extra=extra, keep_payload=False)
    keep = ("partition", "offset", "batch_id") if with_batch else ("partition", "offset")
    return clean_from_classified(classified, keep=keep)


def reuse(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate that several branches of a plan read.

    Without it every branch (and every scalar subquery) would scan and parse the
    topic again. The data is written once to the shared checkpoint folder, which
    also cuts the lineage, so a lost executor does not recompute the parse.
    Callers use it only for aggregates whose size is bounded by keys such as
    (batch, product), never for raw rows. Without a checkpoint folder the data is
    cached on executors (memory, then disk) instead: still computed once, but a
    lost executor recomputes it from the topic.
    """
    return materialize(df)


def batch_name_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(batch_id, Product_Name, rows, qty_sum) over clean rows, materialized once.

    NULL and "" names keep their own rows, so the summary also yields every
    non-empty batch and its clean row count.
    """
    clean = clean_rows(spark, tables_dir, with_batch=True)
    summary = clean.groupBy("batch_id", "Product_Name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("Quantity_int").cast("long")).alias("qty_sum"))
    return reuse(summary)


def summary_units(summary: DataFrame) -> DataFrame:
    """(batch_id, product_name, qty_sum) of named products from a batch-name summary."""
    return named_rows(summary).select("batch_id", F.col("Product_Name").alias("product_name"), "qty_sum")


def summary_batches(summary: DataFrame) -> DataFrame:
    """(batch_id, clean_rows) of every non-empty batch from a batch-name summary."""
    return summary.groupBy("batch_id").agg(F.sum("rows").alias("clean_rows"))


def named_rows(clean: DataFrame) -> DataFrame:
    """Rows whose Product_Name is neither NULL nor "" (names compare exactly)."""
    return clean.filter(F.col("Product_Name").isNotNull() & (F.col("Product_Name") != ""))


def batch_units(clean_with_batch: DataFrame) -> DataFrame:
    """Units per (batch_id, product_name) over named rows, as 64-bit sums."""
    return (named_rows(clean_with_batch)
            .groupBy("batch_id", F.col("Product_Name").alias("product_name"))
            .agg(F.sum(F.col("Quantity_int").cast("long")).alias("qty_sum")))


def nonempty_batches(clean_with_batch: DataFrame) -> DataFrame:
    """Batches with at least one clean row, and their clean row counts."""
    return clean_with_batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("clean_rows"))
