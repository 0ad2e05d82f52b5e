"""Parsing, cleaning, quarantine and redelivery queries over the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.operators import parsing, redelivery
from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.plans.inputs import classified_messages, clean_rows, table_path, topic_payloads
from salestream.plans.parallelism import spread_narrow
from salestream.settings import CLEAN_FIELDS
from salestream.sources.topic import decode_payload, read_topic_table
from salestream.streaming.workspace import stored


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept JSON-object messages with partition, offset and the 14 raw fields."""
    return parsing.parse_messages(topic_payloads(spark, tables_dir))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table of the whole topic, keyed by partition and offset."""
    return clean_rows(spark, tables_dir)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: every message that does not become a clean row, with the first failed check."""
    rejected = classified_messages(spark, tables_dir).filter(F.col("reason").isNotNull())
    return stored(rejected.select("partition", "offset", "payload", "reason"), "quarantine")


def reject_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per daily batch and outcome ('clean' or the rejection reason)."""
    return (classified_messages(spark, tables_dir, keep_payload=False)
            .groupBy("batch_id", F.coalesce("reason", F.lit("clean")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once: copies, first copy, time span and order id."""
    raw = spread_narrow(read_topic_table(spark, table_path(tables_dir, "sale_messages")))
    raw = raw.filter(F.col("value").isNotNull() & (F.length("value") > 0))
    payloads = raw.select("partition", "offset", "timestamp", redelivery.payload_digest(F.col("value")).alias("digest"),
                          decode_payload(F.col("value")).alias("payload"))
    kept = parsing.looks_like_object(F.col("payload")) & parsing.mentions_order_id(F.col("payload"))
    order_id = parsing.sale_struct(F.when(kept, F.col("payload")))["Order_ID"]
    messages = payloads.select("digest", "timestamp", "partition", "offset", order_id.alias("order_id"))
    return redelivery.duplicate_payloads(messages)


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales with the timestamp of their message, without byte-identical redeliveries (first copy kept)."""
    raw = spread_narrow(read_topic_table(spark, table_path(tables_dir, "sale_messages")))
    payloads = raw.select("partition", "offset", "timestamp", redelivery.payload_digest(F.col("value")).alias("digest"),
                          decode_payload(F.col("value")).alias("payload"))
    classified = classify_messages(payloads, extra=("timestamp", "digest"), keep_payload=False)
    clean = clean_from_classified(classified, keep=("partition", "offset", "timestamp", "digest"))
    return redelivery.first_copies(clean, ["timestamp", "partition", "offset", *CLEAN_FIELDS])


def dedup_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales with byte-identical redeliveries removed."""
    return first_deliveries(spark, tables_dir).drop("timestamp")


__all__ = ["clean_sales", "dedup_clean_sales", "duplicate_messages", "first_deliveries", "parse_messages",
           "reject_counts_per_batch", "reject_quarantine"]
