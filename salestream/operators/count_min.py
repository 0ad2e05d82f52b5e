"""Weighted Count-Min sketch (Cormode and Muthukrishnan, 2005) as a DataFrame.

The sketch is a table of counters ``(row_idx, bucket, total)``: each key adds its
weight to one bucket per row, and its estimate is the smallest of its counters,
never below the true total. Weights are summed per key before hashing, so a hot
key costs one update per row of the sketch, not one per input row; the counter
table holds at most ``depth * width`` rows whatever the input size, which is what
makes it safe to broadcast for lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.functions.hashing import hash_positions
from salestream.settings import CMS_DEPTH, CMS_WIDTH


def key_cells(keys: DataFrame, key: str = "product_name", depth: int = CMS_DEPTH,
              width: int = CMS_WIDTH) -> DataFrame:
    """One row per key and sketch row: the key's columns plus row_idx and bucket."""
    return keys.select("*", F.posexplode(hash_positions(F.col(key), depth, width)).alias("row_idx", "bucket")) \
        .withColumn("row_idx", F.col("row_idx").cast("int")).withColumn("bucket", F.col("bucket").cast("int"))


def build(weights: DataFrame, key: str = "product_name", weight: str = "qty_sum",
          depth: int = CMS_DEPTH, width: int = CMS_WIDTH, by: tuple[str, ...] = ()) -> DataFrame:
    """Counters of the sketch of ``weights`` (rows of key and weight; weights <= 0 skipped).

    With ``by`` columns (such as ``batch_id``) one sketch is built per group.
    Returns ``(*by, row_idx, bucket, total)``, non-zero counters only.
    """
    per_key = (weights.filter(F.col(key).isNotNull() & (F.col(weight) > 0))
               .groupBy(*by, key).agg(F.sum(F.col(weight).cast("long")).alias("_w")))
    return (key_cells(per_key, key, depth, width)
            .groupBy(*by, "row_idx", "bucket").agg(F.sum("_w").alias("total")))


def merge(*sketches: DataFrame) -> DataFrame:
    """Add sketches of the same shape cell by cell."""
    union = sketches[0]
    for s in sketches[1:]:
        union = union.unionByName(s)
    return union.groupBy("row_idx", "bucket").agg(F.sum("total").alias("total"))


def estimate(keys: DataFrame, cells: DataFrame, key: str = "product_name",
             depth: int = CMS_DEPTH, width: int = CMS_WIDTH, out: str = "est_units") -> DataFrame:
    """Estimate every key of ``keys`` (distinct keys expected) from the counters.

    The counter table is bounded by depth x width rows, so it is broadcast; a
    missing counter is zero.
    """
    probes = key_cells(keys.select(key), key, depth, width)
    joined = probes.join(F.broadcast(cells.select("row_idx", "bucket", "total")), ["row_idx", "bucket"], "left")
    return joined.groupBy(key).agg(F.min(F.coalesce(F.col("total"), F.lit(0))).cast("long").alias(out))
