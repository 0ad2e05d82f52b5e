"""Queries over the exports of the old job's stored collections.

The old job lost its state on every launch: batch ids restart at 0 and every
product is announced again in the first batch of each launch. Instants are
ISO-8601 UTC text with varying fraction digits, so they are compared as
instants, never as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.text import split_top_text
from salestream.operators.ordering import global_index, instant_key
from salestream.plans.inputs import clean_rows, named_rows, read_table


def legacy_first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sighting per product: the earliest announcement, its doc id and the number of announcements."""
    rows = read_table(spark, tables_dir, "legacy_new_products")
    first = F.min(F.struct(instant_key(F.col("first_seen_at")).alias("k"), "doc_id", "first_seen_at"))
    return (rows.groupBy("product_name")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("announcements"))
            .select("product_name", F.col("f.first_seen_at").alias("first_seen_at"),
                    F.col("f.doc_id").alias("first_doc_id"), "announcements"))


def legacy_run_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches of the old job: a launch starts wherever the batch id does not increase."""
    stats = read_table(spark, tables_dir, "legacy_stats").select("doc_id", "batch_id", "created_at")
    ordered = global_index(stats.withColumn("_k", instant_key(F.col("created_at"))), "_k", "doc_id")
    prev = ordered.select((F.col("idx") + 1).alias("idx"), F.col("batch_id").alias("prev_batch"))
    flagged = ordered.join(prev, "idx", "left")
    starts = flagged.filter(F.col("prev_batch").isNull() | (F.col("batch_id") <= F.col("prev_batch")))
    total = ordered.agg(F.count(F.lit(1))).scalar()
    by_start = Window.orderBy("idx")
    launches = starts.select(
        F.row_number().over(by_start).cast("int").alias("launch_no"), F.col("idx").alias("start_idx"),
        (F.coalesce(F.lead("idx").over(by_start), total) - 1).alias("end_idx"))
    first_row = ordered.select(F.col("idx").alias("start_idx"), F.col("created_at").alias("started_text"))
    last_row = ordered.select(F.col("idx").alias("end_idx"), F.col("created_at").alias("ended_text"),
                              F.col("batch_id").alias("max_batch_id"))
    out = launches.join(first_row, "start_idx").join(last_row, "end_idx")
    batches = (F.col("end_idx") - F.col("start_idx") + 1).cast("long")
    return out.select(
        "launch_no", F.col("started_text").try_cast("timestamp").alias("started_at"),
        F.col("ended_text").try_cast("timestamp").alias("ended_at"), batches.alias("batches"),
        "max_batch_id", (F.col("max_batch_id") + 1 - batches).alias("skipped_batches"))


def legacy_top10_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored top-ten text of every statistics row as ranked rows."""
    stats = read_table(spark, tables_dir, "legacy_stats")
    return stats.select("doc_id", F.posexplode(split_top_text(F.col("top10_products_approx"))).alias("pos", "e")) \
        .select("doc_id", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("e.product_name").alias("product_name"), F.col("e.units").alias("units"))


def catalogue_diff_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names known to only one side: the legacy announcements or the named topic products."""
    topic = named_rows(clean_rows(spark, tables_dir)).select(F.col("Product_Name").alias("product_name")) \
        .distinct().withColumn("t", F.lit(True))
    legacy = read_table(spark, tables_dir, "legacy_new_products").select("product_name").distinct() \
        .withColumn("l", F.lit(True))
    both = topic.join(legacy, "product_name", "full_outer")
    return both.filter(F.col("t").isNull() | F.col("l").isNull()).select(
        "product_name", F.when(F.col("t").isNull(), "legacy_only").otherwise("topic_only").alias("side"))


def sightings_in_range(sightings: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
    """Stored new-product sightings with a batch id in [first_batch, last_batch]."""
    return sightings.filter(F.col("batch_id").between(first_batch, last_batch))


def latest_stats(stats: DataFrame, tie: str = "doc_id") -> DataFrame:
    """The statistics row written last: latest created_at instant, ties by larger ``tie``."""
    return stats.orderBy(F.desc(instant_key(F.col("created_at"))), F.desc(tie)).limit(1)


def query_new_products(spark: SparkSession, tables_dir: str, first_batch: int = 0, last_batch: int = 99) -> DataFrame:
    """Stored sightings with a batch id in [first_batch, last_batch], from every launch."""
    rows = read_table(spark, tables_dir, "legacy_new_products")
    return sightings_in_range(rows, first_batch, last_batch).select(
        "doc_id", "batch_id", "product_name", "first_seen_at")


def query_latest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics row written last (latest instant, ties: larger doc id)."""
    stats = read_table(spark, tables_dir, "legacy_stats")
    return latest_stats(stats).select(
        "doc_id", "batch_id", "unique_products_approx", "top10_products_approx", "created_at")
