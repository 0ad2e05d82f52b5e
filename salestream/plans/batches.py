"""Per-batch views of the topic replayed in daily batches, and their exact checks.

Batch ``b`` holds the messages whose timestamp falls on UTC day ``b`` counted
from 2025-01-01. These are the batch forms of the streaming job's per-batch
figures: they compute every batch at once from the same expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.batches import batch_date
from salestream.functions.text import name_key
from salestream.operators import bloom
from salestream.plans.inputs import (batch_name_summary, batch_units, clean_rows, named_rows, nonempty_batches,
                                     read_table, summary_batches, summary_units)
from salestream.plans.rankings import exact_running_top, render_ranking
from salestream.settings import DISTINCT_RSD


def utc_now_text() -> str:
    """The current instant as ISO-8601 UTC text with microseconds."""
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds").replace("+00:00", "Z")


def product_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per named product within each daily batch."""
    return batch_units(clean_rows(spark, tables_dir, with_batch=True))


def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per daily batch."""
    return nonempty_batches(clean_rows(spark, tables_dir, with_batch=True))


def unique_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct product names per batch ("" counts, NULL does not)."""
    return (clean_rows(spark, tables_dir, with_batch=True).groupBy("batch_id")
            .agg(F.approx_count_distinct("Product_Name", DISTINCT_RSD).alias("unique_products_approx")))


def exact_unique_products_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct product names per batch ("" counts, NULL does not)."""
    return (clean_rows(spark, tables_dir, with_batch=True).groupBy("batch_id")
            .agg(F.count_distinct("Product_Name").alias("unique_products")))


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per batch."""
    return (clean_rows(spark, tables_dir, with_batch=True).groupBy("batch_id")
            .agg(F.approx_count_distinct("Customer_ID", DISTINCT_RSD).alias("customers_approx")))


def distinct_products_total_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct named products over the whole topic, by merging per-batch HLL sketches."""
    named = named_rows(clean_rows(spark, tables_dir, with_batch=True))
    per_batch = named.groupBy("batch_id").agg(F.hll_sketch_agg("Product_Name").alias("sketch"))
    return per_batch.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products_approx"))


def unique_products_running_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each non-empty batch, estimated distinct named products over batches so far.

    Each batch contributes one HLL sketch; the running estimate unions the
    sketches of batches up to b, so no batch is rescanned.
    """
    summary = batch_name_summary(spark, tables_dir)
    per_batch = (named_rows(summary).groupBy("batch_id").agg(F.hll_sketch_agg("Product_Name").alias("sketch")))
    batches = summary_batches(summary).select("batch_id").join(per_batch, "batch_id", "left")
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.hll_union_agg("sketch", True).over(w)
    return batches.select("batch_id", F.coalesce(F.hll_sketch_estimate(running), F.lit(0)).alias("products_so_far"))


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: clean rows, rows dated before the batch day (and by how much), rows dated after."""
    clean = clean_rows(spark, tables_dir, with_batch=True)
    days_late = F.datediff(batch_date(F.col("batch_id")), F.col("Order_Date"))
    return clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(days_late > 0, 1)).alias("late_rows"),
        F.max(F.when(days_late > 0, days_late)).cast("int").alias("max_days_late"),
        F.count(F.when(days_late < 0, 1)).alias("early_rows"))


def trending_products(spark: SparkSession, tables_dir: str, window: int = 7, factor: float = 3.0,
                      min_units: int = 20) -> DataFrame:
    """Products whose batch units reach ``factor`` x their mean over the previous ``window`` batches."""
    units = batch_units(clean_rows(spark, tables_dir, with_batch=True))
    w = Window.partitionBy("product_name").orderBy("batch_id").rangeBetween(-window, -1)
    prior = F.coalesce(F.sum("qty_sum").over(w), F.lit(0)) / F.lit(float(window))
    return (units.withColumn("prior_avg", prior.cast("double"))
            .filter((F.col("batch_id") >= window) & (F.col("qty_sum") >= min_units)
                    & (F.col("qty_sum") >= F.lit(factor) * F.col("prior_avg")))
            .select("batch_id", "product_name", F.col("qty_sum").alias("units"), "prior_avg"))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name groups that differ only by case, white space or Unicode composition."""
    clean = clean_rows(spark, tables_dir).filter(F.col("Product_Name").isNotNull())
    per_name = clean.groupBy(F.col("Product_Name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_name.withColumn("name_key", name_key(F.col("name"))).filter(F.col("name_key") != "")
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("row_count"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.col("variants") >= 2))


# ------------------------------------------------------------- first sightings


def first_batches(clean_with_batch: DataFrame) -> DataFrame:
    """``(product_name, batch_id)``: the first batch of every named product.

    Accepts clean rows or a batch-name summary (both have batch_id and Product_Name).
    """
    return (named_rows(clean_with_batch).groupBy(F.col("Product_Name").alias("product_name"))
            .agg(F.min("batch_id").alias("batch_id")))


def bloom_sightings(clean_with_batch: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(batch_id, product_name)`` announced by the membership filter, batch by batch."""
    return bloom.first_claims(first_batches(clean_with_batch), known=known)


def exact_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first batch of every named product."""
    return first_batches(clean_rows(spark, tables_dir, with_batch=True)).select("product_name", "batch_id")


def stream_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the membership filter announces as new, with the batch and processing time."""
    sightings = bloom_sightings(clean_rows(spark, tables_dir, with_batch=True))
    return sightings.select("batch_id", "product_name", F.lit(utc_now_text()).alias("first_seen_at"))


def new_product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced new products per non-empty batch, zero included."""
    summary = batch_name_summary(spark, tables_dir)
    counts = bloom_sightings(summary).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_products"))
    return (summary_batches(summary).select("batch_id").join(counts, "batch_id", "left")
            .select("batch_id", F.coalesce("new_products", F.lit(0)).cast("long").alias("new_products")))


def new_product_detection_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: true first appearances, filter announcements and the launches missed."""
    summary = batch_name_summary(spark, tables_dir)
    true_new = first_batches(summary).groupBy("batch_id").agg(F.count(F.lit(1)).alias("true_new"))
    detected = bloom_sightings(summary).groupBy("batch_id").agg(F.count(F.lit(1)).alias("detected"))
    out = (summary_batches(summary).select("batch_id").join(true_new, "batch_id", "left")
           .join(detected, "batch_id", "left")
           .select("batch_id", F.coalesce("true_new", F.lit(0)).cast("long").alias("true_new"),
                   F.coalesce("detected", F.lit(0)).cast("long").alias("detected")))
    return out.withColumn("missed", F.col("true_new") - F.col("detected"))


def new_products_after_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New products on the topic once the filter is seeded with every legacy announcement."""
    legacy = read_table(spark, tables_dir, "legacy_new_products").select("product_name")
    seeded = bloom.build(legacy)
    return bloom_sightings(clean_rows(spark, tables_dir, with_batch=True), known=seeded) \
        .select("batch_id", "product_name")


def bloom_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The membership filter of every named product on the topic, as 64-bit words."""
    named = named_rows(clean_rows(spark, tables_dir)).select(F.col("Product_Name").alias("product_name"))
    return bloom.build(named)


def bloom_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy product names tested against the filter of every named topic product."""
    named = named_rows(clean_rows(spark, tables_dir)).select(F.col("Product_Name").alias("product_name"))
    probes = read_table(spark, tables_dir, "legacy_new_products").select("product_name")
    return bloom.probe(probes, bloom.build(named))


def exact_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics row of each non-empty batch: rows, distinct names, new products, top ten."""
    summary = batch_name_summary(spark, tables_dir)
    batches = summary.groupBy("batch_id").agg(F.sum("rows").alias("clean_rows"),
                                             F.count("Product_Name").alias("unique_products"))
    new = first_batches(summary).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_products"))
    top = render_ranking(exact_running_top(summary_units(summary), batches.select("batch_id")), "value")
    return (batches.join(new, "batch_id", "left").join(top, "batch_id", "left")
            .select("batch_id", "clean_rows", "unique_products",
                    F.coalesce("new_products", F.lit(0)).cast("long").alias("new_products"),
                    F.coalesce("text", F.lit("")).alias("top10_products")))
