"""Producer and consumer jobs between the topic and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.plans.exports import json_encode
from salestream.plans.inputs import read_table, table_path, topic_payloads
from salestream.settings import CLEAN_FIELDS
from salestream.sources.topic import read_topic_stream
from salestream.streaming.topic_io import drain_to_table, header_value, payload_stream, publish, publish_keyed
from salestream.streaming.workspace import new_run_dir


def topic_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message delivered by a subscription from the earliest offset, as payload text.

    The stored topic copy is followed as a file stream; missing files (lost
    offsets) are skipped without failing. The query drains the stream into a table
    and reads it back.
    """
    root = new_run_dir(spark, "topic_stream_source")
    messages = read_topic_stream(spark, path=table_path(tables_dir, "sale_messages"))
    drain_to_table(payload_stream(messages), f"{root}/payloads", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/payloads").select("partition", "offset", "timestamp", "payload")


def csv_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every export record as one JSON message, in file and record order, and read them back.

    Files are ordered by modification time then name, records by their place in the
    file. A file that cannot be read fails the job before anything is published.
    """
    files = read_table(spark, tables_dir, "csv_exports")
    unreadable = files.filter(F.col("content").isNull()).select("file_name").limit(1).collect()
    if unreadable:
        raise ValueError(f"export file {unreadable[0][0]!r} could not be read")
    encoded = json_encode(spark, tables_dir).join(files.select("file_name", "modified_at"), "file_name")
    headers = F.array(F.struct(F.lit("file_name").alias("key"), F.col("file_name").cast("binary").alias("value")),
                      F.struct(F.lit("record_no").alias("key"),
                               F.col("record_no").cast("string").cast("binary").alias("value")))
    records = encoded.withColumn("headers", headers)
    root = new_run_dir(spark, "csv_to_topic_job")
    publish(records, path=f"{root}/topic", order=("modified_at", "file_name", "record_no"))
    back = spark.read.parquet(f"{root}/topic")
    return back.select(header_value("file_name").alias("file_name"),
                       header_value("record_no").cast("long").alias("record_no"), "value")


def clean_sales_topic_job(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Publish the clean sales as JSON messages, keyed by order and in the order of arrival, and read them back."""
    payloads = topic_payloads(spark, tables_dir)
    classified = classify_messages(payloads, extra=("timestamp",), keep_payload=False)
    clean = clean_from_classified(classified, keep=("timestamp", "partition", "offset"))
    sales = clean.select("Order_ID", "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                         F.to_json(F.struct("partition", "offset", *CLEAN_FIELDS)).cast("binary").alias("value"))
    path = f"{new_run_dir(spark, 'clean_sales_topic')}/topic"
    publish_keyed(sales, key="Order_ID", order=("timestamp", "source_partition", "source_offset"), partitions=partitions, path=path)
    source = F.from_json(F.col("value").cast("string"), "partition int, offset long")
    back = spark.read.schema("key binary, value binary, partition int, offset long").parquet(path)
    return back.select(source["partition"].alias("source_partition"), source["offset"].alias("source_offset"),
                       F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                       F.col("key").cast("string").alias("message_key"), "value")
