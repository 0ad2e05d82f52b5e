"""The sales topic: one message per order line.

A batch read takes a table with the columns a Kafka source delivers
(``partition``, ``offset``, ``timestamp``, ``value`` ...); a streaming read
subscribes to Kafka from the earliest offset, or follows such a table written
as files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("partition", "offset", "timestamp", "value")


def decode_payload(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored copy of the topic (Parquet) with the message columns only."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def payload_positions(messages: DataFrame) -> DataFrame:
    """Every message as partition, offset, timestamp and decoded payload."""
    return messages.select("partition", "offset", "timestamp", decode_payload(F.col("value")).alias("payload"))


def read_topic_stream(
    spark: SparkSession,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
    schema=None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic from the earliest offset, tolerating lost offsets.

    With ``bootstrap_servers`` and ``topic`` this reads Kafka; with ``path`` it
    follows Parquet files that hold the same message columns (an offline copy of
    the topic). Missing offsets are skipped rather than failing the query.
    """
    if bootstrap_servers is not None:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("give bootstrap_servers and topic, or path")
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*TOPIC_COLUMNS)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder of files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
