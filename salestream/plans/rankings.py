"""Best-seller rankings: exact and Count-Min estimated, overall and after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.hashing import hash_position
from salestream.functions.money import finite
from salestream.operators import count_min, running_top
from salestream.plans.inputs import (batch_name_summary, clean_rows, named_rows, reuse, summary_batches,
                                     summary_units)
from salestream.settings import CMS_DEPTH, CMS_WIDTH, TOP_N


def product_totals(clean: DataFrame) -> DataFrame:
    """Exact units per named product: (product_name, units)."""
    return (named_rows(clean).groupBy(F.col("Product_Name").alias("product_name"))
            .agg(F.sum(F.col("Quantity_int").cast("long")).alias("units")))


def top_by(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows 1..n by ``value`` descending, ties by product_name, with a ``rank`` column."""
    top = df.orderBy(F.desc(value), "product_name").limit(n)
    w = Window.orderBy(F.desc(value), "product_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", value)


def exact_running_top(units: DataFrame, batches: DataFrame, k: int = TOP_N) -> DataFrame:
    """Exact top k by cumulative units after every batch in ``batches``.

    ``units`` has (batch_id, product_name, qty_sum) per batch. A product's value holds until it sells again.
    """
    by_product = Window.partitionBy("product_name").orderBy("batch_id")
    so_far = by_product.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = reuse(units.select("batch_id", "product_name", F.sum("qty_sum").over(so_far).alias("value")))
    floors = reuse(running_top.batch_floors(steps, batches, k))
    products = steps.groupBy("product_name").agg(F.min("batch_id").alias("first_batch"),
                                                 F.max("value").alias("final"))
    pairs = running_top.candidate_pairs(products, floors).join(steps, ["batch_id", "product_name"], "left")
    values = pairs.withColumn("value", F.last("value", ignorenulls=True).over(so_far))
    return running_top.rank_top(values, k)


# Neighbouring counters of a sketch row whose running sums one task takes.
SLICE = 100


def cumulative_arrays(units: DataFrame, batches: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH,
                      prior_cells: DataFrame | None = None, first_batch: int | None = None) -> DataFrame:
    """(batch_id, totals): the counters over batches <= b as one row-major array per batch.

    Increments are grouped by slices of SLICE counters; each group turns its
    sparse increments into a batches x SLICE matrix and takes running sums down
    the batches with numpy. Its size is set by the number of batches, not by the
    data volume.
    """
    slices = -(-width // SLICE)
    slice_of = (F.col("row_idx") * slices + F.floor(F.col("bucket") / SLICE)).cast("int").alias("slice")
    inside = (F.col("bucket") % SLICE).cast("int").alias("place")
    touched = count_min.key_cells(units.select("batch_id", "product_name", "qty_sum"), "product_name", depth, width)
    parts = touched.groupBy("batch_id", slice_of, inside).agg(F.sum("qty_sum").alias("total"))
    markers = batches.select("batch_id", F.explode(F.sequence(F.lit(0), F.lit(depth * slices - 1))).alias("slice"),
                             F.lit(0).alias("place"), F.lit(0).cast("long").alias("total"))
    parts = parts.unionByName(markers)
    if prior_cells is not None:
        parts = parts.unionByName(prior_cells.select(F.lit(first_batch).cast("long").alias("batch_id"), slice_of, inside,
                                                     "total"))

    def running(pdf):
        import numpy as np
        import pandas as pd

        ids = np.sort(pdf["batch_id"].unique())
        number = int(pdf["slice"].iloc[0])
        matrix = np.zeros((len(ids), min(SLICE, width - number % slices * SLICE)), dtype=np.int64)
        np.add.at(matrix, (np.searchsorted(ids, pdf["batch_id"].to_numpy()), pdf["place"].to_numpy()),
                  pdf["total"].to_numpy())
        return pd.DataFrame({"batch_id": ids, "slice": number, "totals": list(matrix.cumsum(axis=0))})

    rows = parts.groupBy("slice").applyInPandas(running, "batch_id long, slice int, totals array<long>")
    ordered = F.array_sort(F.collect_list(F.struct("slice", "totals")))
    return rows.groupBy("batch_id").agg(F.flatten(F.transform(ordered, lambda e: e["totals"])).alias("totals"))


def estimates_at(pairs: DataFrame, arrays: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """``pairs`` (batch_id, product_name and any others) with ``value``, their estimate from the sketch at that batch.

    ``arrays`` holds the counters of each batch (see :func:`cumulative_arrays`).
    """
    reads = [F.element_at("totals", (F.lit(i * width + 1) + hash_position(F.col("product_name"), i, width))
                          .cast("int")) for i in range(depth)]
    return pairs.join(arrays, "batch_id").select(*pairs.columns, F.least(*reads).cast("long").alias("value"))


def approx_running_top(units: DataFrame, batches: DataFrame, k: int = TOP_N, depth: int = CMS_DEPTH,
                       width: int = CMS_WIDTH, prior_cells: DataFrame | None = None,
                       prior_candidates: DataFrame | None = None,
                       batch_range: tuple[int, int, int] | None = None) -> DataFrame:
    """Top k by Count-Min estimate over batches <= b, for every b in ``batches``.

    Candidates at ``b`` are the named products seen in batches <= b, plus
    ``prior_candidates`` (product_name) when the sketch continues from
    ``prior_cells``, the counters of earlier batches. ``batch_range`` is
    (count, first, last) of ``batches`` when the caller already knows it.
    """
    if batch_range is None:
        row = batches.agg(F.count(F.lit(1)), F.min("batch_id"), F.max("batch_id")).first()
        batch_range = (row[0], row[1], row[2])
    stats = dict(zip(("n", "lo", "hi"), batch_range))
    if not stats["n"]:
        return units.sparkSession.createDataFrame(
            [], "batch_id long, rank int, product_name string, value long")
    arrays = reuse(cumulative_arrays(units, batches, depth, width, prior_cells, stats["lo"]))
    appear = estimates_at(units.select("batch_id", "product_name"), arrays, depth, width)
    floors = reuse(running_top.batch_floors(appear, batches, k))
    firsts = units.groupBy("product_name").agg(F.min("batch_id").alias("first_batch"))
    if prior_candidates is not None:
        carried = prior_candidates.select("product_name").withColumn("first_batch", F.lit(stats["lo"]).cast("long"))
        firsts = firsts.unionByName(carried).groupBy("product_name").agg(F.min("first_batch").alias("first_batch"))
    at_end = firsts.withColumn("batch_id", F.lit(stats["hi"]).cast("long"))
    products = estimates_at(at_end, arrays, depth, width).select("product_name", "first_batch", F.col("value").alias("final"))
    pairs = running_top.candidate_pairs(products, floors)
    values = estimates_at(pairs, arrays, depth, width)
    return running_top.rank_top(values, k)


def render_ranking(ranked: DataFrame, value: str, sep: str = ":") -> DataFrame:
    """``(batch_id, text)``: entries "name<sep>value" in rank order joined by ", "."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "product_name", value)))
    return ranked.groupBy("batch_id").agg(F.array_join(F.transform(
        entries, lambda e: F.concat(e["product_name"], F.lit(sep), e[value].cast("string"))), ", ").alias("text"))


# ---------------------------------------------------------------- query plans


def named_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact units per named product over the whole topic, materialized once."""
    return reuse(product_totals(clean_rows(spark, tables_dir)))


def top_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the largest Count-Min estimates over the whole topic."""
    totals = named_totals(spark, tables_dir)
    cells = count_min.build(totals, weight="units")
    est = count_min.estimate(totals, cells)
    return top_by(est, "est_units", TOP_N)


# Rupees on one order line that no sale reaches.
MAX_TOTAL = 1e12


def top_products_by_revenue_approx(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The products with the most revenue, estimated from a revenue-weighted Count-Min sketch.

    Weights are each product's finite totals rounded to whole paise, so the sketch
    keeps exact integer counters; estimates never fall below the true revenue. A total
    of MAX_TOTAL or more is an input error and has no weight.
    """
    clean = named_rows(clean_rows(spark, tables_dir))
    amount = F.col("Total_Sales_INR_double")
    paise = F.when(finite(amount) & (F.abs(amount) < MAX_TOTAL), F.round(amount * 100).cast("long"))
    totals = reuse(clean.groupBy(F.col("Product_Name").alias("product_name"))
                   .agg(F.coalesce(F.sum(paise), F.lit(0)).alias("paise")))
    est = count_min.estimate(totals, count_min.build(totals, weight="paise"), out="est_paise")
    top = top_by(est, "est_paise", n)
    return top.select("rank", "product_name",
                      (F.col("est_paise").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("est_revenue"))


def count_min_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-Min estimate of cumulative units for every named product."""
    totals = named_totals(spark, tables_dir)
    return count_min.estimate(totals, count_min.build(totals, weight="units"))


def count_min_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-zero counters of the Count-Min sketch of units over the whole topic."""
    totals = product_totals(clean_rows(spark, tables_dir))
    return count_min.build(totals, weight="units").select("row_idx", "bucket", "total")


def candidate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact set of named products with a positive unit sum (the sketch's keys)."""
    totals = product_totals(clean_rows(spark, tables_dir))
    return totals.filter(F.col("units") > 0).select("product_name")


def heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products whose estimated units are at least ``share`` of all named units."""
    totals = named_totals(spark, tables_dir)
    est = count_min.estimate(totals, count_min.build(totals, weight="units"))
    grand = totals.agg(F.sum("units")).scalar()
    return est.filter(F.col("est_units") >= grand * F.lit(share)).select("product_name", "est_units")


def count_min_error_audit(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Sketch estimate against exact units for the n best-selling products."""
    totals = named_totals(spark, tables_dir)
    cells = count_min.build(totals, weight="units")
    top = totals.orderBy(F.desc("units"), "product_name").limit(n)
    est = count_min.estimate(top, cells)
    return top.join(est, "product_name").select(
        "product_name", "units", "est_units", (F.col("est_units") - F.col("units")).alias("over_by"))


def top_products_since_reset(spark: SparkSession, tables_dir: str, reset_batch: int = 90) -> DataFrame:
    """Final top ten when candidates were cleared before ``reset_batch`` but counts kept."""
    units = summary_units(batch_name_summary(spark, tables_dir))
    cells = count_min.build(units)
    recent = units.filter(F.col("batch_id") >= reset_batch).select("product_name").distinct()
    est = count_min.estimate(recent, cells)
    return top_by(est, "est_units", TOP_N)


def stream_running_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each non-empty daily batch, the top ten by estimate over batches so far."""
    summary = batch_name_summary(spark, tables_dir)
    ranked = approx_running_top(summary_units(summary), summary_batches(summary))
    return ranked.select("batch_id", "rank", "product_name", F.col("value").alias("est_units"))


def exact_running_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each non-empty daily batch, the exact top ten by units over batches so far."""
    summary = batch_name_summary(spark, tables_dir)
    ranked = exact_running_top(summary_units(summary), summary_batches(summary))
    return ranked.select("batch_id", "rank", "product_name", F.col("value").alias("units"))


def category_top_products(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n best-selling products by units within each category (exact text, NULL its own)."""
    named = named_rows(clean_rows(spark, tables_dir))
    per = named.groupBy(F.col("Product_Category").alias("category"), F.col("Product_Name").alias("product_name")) \
        .agg(F.sum(F.col("Quantity_int").cast("long")).alias("units"))
    w = Window.partitionBy("category").orderBy(F.desc("units"), "product_name")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n) \
        .select("category", "rank", "product_name", "units")
