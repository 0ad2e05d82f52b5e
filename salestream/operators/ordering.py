"""Global order without single-task windows.

A window ordered over a whole table runs in one task. ``global_index`` numbers
rows 0..n-1 in a total order with range partitioning instead: rows are sorted
within range partitions, each partition counts its rows, and a row's index is
the rows in earlier partitions plus its place in its own. Only the per-partition
counts (one row per partition) are combined in one place.

The tagged rows are checkpointed before counting: the counts and the rows must
see the same partitions, and two separately planned reads of one shuffle may be
coalesced differently at run time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def instant_key(text: Column) -> Column:
    """Sortable key of ISO-8601 UTC text with 0 to 9 fraction digits.

    Text order is not time order when fraction lengths differ, and timestamps
    keep only microseconds, so the key pairs the whole-second instant with the
    fraction padded to nine digits.
    """
    seconds = F.regexp_replace(text, r"\.[0-9]*", "").try_cast("timestamp")
    frac = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 9, "0")
    return F.struct(seconds.alias("s"), frac.alias("f"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: a reliable checkpoint when a checkpoint folder is set, else a cache."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def global_index(df: DataFrame, *order: Column | str, name: str = "idx") -> DataFrame:
    """Add ``name`` (bigint): the row's position 0..n-1 in the total order ``order``."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    tagged = tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_pid", "_mono", "_local", "_base"))
