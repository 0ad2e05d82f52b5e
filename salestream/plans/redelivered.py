"""What messages delivered more than once do to the statistics of each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.batches import day_batch
from salestream.operators import redelivery
from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.plans.inputs import reuse, summary_units, table_path
from salestream.plans.parallelism import spread_narrow
from salestream.plans.rankings import approx_running_top, render_ranking
from salestream.settings import DISTINCT_RSD
from salestream.sources.topic import decode_payload, read_topic_table


def _summary(rows: DataFrame) -> DataFrame:
    return reuse(rows.groupBy(day_batch(F.col("timestamp")).alias("batch_id"), "Product_Name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("Quantity_int").cast("long")).alias("qty_sum")))


def _statistics(summary: DataFrame, batches: DataFrame, suffix: str) -> DataFrame:
    """Rows, named units, distinct estimate and running top ten of every batch in ``batches``."""
    named = F.col("Product_Name") != ""
    counts = summary.groupBy("batch_id").agg(
        F.sum("rows").alias(f"rows_{suffix}"), F.sum(F.when(named, F.col("qty_sum"))).alias(f"units_{suffix}"),
        F.approx_count_distinct("Product_Name", DISTINCT_RSD).alias(f"unique_products_{suffix}"))
    top = render_ranking(approx_running_top(summary_units(summary), batches), "value")
    joined = batches.join(counts, "batch_id", "left").join(top, "batch_id", "left")
    return joined.withColumnRenamed("text", f"top10_products_{suffix}").fillna(0).fillna("")


def dedup_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each daily batch with and without redelivered payloads, and what these add."""
    raw = spread_narrow(read_topic_table(spark, table_path(tables_dir, "sale_messages")))
    payloads = raw.select("partition", "offset", "timestamp", redelivery.payload_digest(F.col("value")).alias("digest"),
                          decode_payload(F.col("value")).alias("payload"))
    place = ("partition", "offset", "timestamp", "digest")
    classified = classify_messages(payloads, extra=("timestamp", "digest"), keep_payload=False)
    clean = clean_from_classified(classified, keep=place).select(*place, "Product_Name", "Quantity_int")
    every = _summary(clean)
    once = _summary(redelivery.first_copies(clean, ["timestamp", "Product_Name", "Quantity_int"]))
    batches = every.select("batch_id").distinct()
    both = _statistics(every, batches, "approx").join(_statistics(once, batches, "dedup"), "batch_id")
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(
        "batch_id", F.col("rows_approx").alias("clean_rows"), (F.col("rows_approx") - F.col("rows_dedup")).alias("resent_rows"),
        F.sum(F.col("units_approx") - F.col("units_dedup")).over(so_far).alias("resent_units"),
        "unique_products_approx", "unique_products_dedup", "top10_products_approx", "top10_products_dedup")
