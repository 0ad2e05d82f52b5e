"""Top-k after every batch over values that only grow: running best-seller lists.

For each batch ``b`` and every product seen in batches up to ``b``, a value
(exact cumulative units, or a Count-Min estimate over batches up to ``b``) is
ranked, and the first ``k`` are kept. Expanding every product over every later
batch would cost products x batches rows; instead pairs are pruned with a bound
that never drops a true top-k entry:

* values never decrease from batch to batch and the candidate set only grows,
  so the true k-th value at ``b`` is at least ``L*(b)``, the running maximum over
  batches ``<= b`` of the k-th largest value among the products that appear in
  that batch (cheap: those values are computed anyway);
* a product's value at ``b`` is at most its final value.

So a pair ``(p, b)`` can be in the top k only if ``final(p) >= L*(b)``. Only those
pairs get a value and a rank. ``L*`` never falls, so a product qualifies for one
unbroken range of batches that begins with its first, or for none; most products are
out after a look at the bound of their first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_floors(appear: DataFrame, batches: DataFrame, k: int) -> DataFrame:
    """``(batch_id, floor)``: running max of the k-th largest appearing value.

    ``appear`` has (batch_id, product_name, value) for products appearing in a
    batch; ``batches`` lists every batch that gets a ranking.
    """
    w = Window.partitionBy("batch_id").orderBy(F.desc("value"), "product_name")
    # "rank <= k" lets Spark keep only the first k rows per batch before the shuffle.
    top = appear.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    kth = (top.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"))
           .select("batch_id", F.when(F.col("_n") == k, F.col("_min")).alias("_kth")))
    per_batch = batches.select("batch_id").join(kth, "batch_id", "left")
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select("batch_id", F.coalesce(F.max("_kth").over(running), F.lit(0)).cast("long").alias("floor"))


def candidate_pairs(products: DataFrame, floors: DataFrame) -> DataFrame:
    """``(batch_id, product_name)`` pairs that can reach the top k.

    ``products`` has product_name, first_batch and final value ``final``.
    """
    bounds = floors.select(F.col("batch_id").alias("first_batch"), F.col("floor").alias("_floor"))
    able = products.join(bounds, "first_batch").filter(F.col("_floor") <= F.col("final"))
    every = floors.agg(F.array_sort(F.collect_list(F.struct("batch_id", "floor")))).scalar()  # one entry per batch
    reach = F.filter("_every", lambda b: (b.batch_id >= F.col("first_batch")) & (b.floor <= F.col("final")))
    spread = able.withColumn("_every", every).select(F.explode(reach).alias("_b"), "product_name")
    return spread.select("_b.batch_id", "product_name")


def rank_top(values: DataFrame, k: int, value: str = "value") -> DataFrame:
    """``(batch_id, rank, product_name, value)`` for ranks 1..k, value descending, ties by name."""
    w = Window.partitionBy("batch_id").orderBy(F.desc(value), "product_name")
    return (values.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("batch_id", F.col("rank").cast("int"), "product_name", value))
