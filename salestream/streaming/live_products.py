"""One live row per product on the stream: first and latest sale, units and price, and who is new.

The products' figures are keyed state in Spark's own state store, so a micro-batch reads and
writes the state of the products that it holds and of no others. What changed is appended to a
table of versions, of which readers take each product's latest; merges drop the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.plans.inputs import named_rows
from salestream.sources.topic import payload_positions
from salestream.streaming.merging import BackgroundMerges, BatchTable

VERSIONS = ("product_name string, first_sold_at timestamp, last_sold_at timestamp, row_count long, units long, "
            "last_price double, new_in_batch long")
BATCHES_PER_DAY = 24 * 3600 // 5


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each product's latest row, which counts the most sales, and the batch that announced it."""
    names = [c for c in versions.columns if c not in ("product_name", "new_in_batch")]
    latest = versions.groupBy("product_name").agg(F.max_by(F.struct(*names), "row_count").alias("latest"),
                                                  F.max("new_in_batch").alias("new_in_batch"))
    return latest.select("product_name", "latest.*", "new_in_batch").select(versions.columns)


def product_state(clean: DataFrame) -> DataFrame:
    """Running figures of every named product; ``clean`` has the message timestamp besides the clean columns.

    All rows of a micro-batch carry its start, so a product is new when its first and last start are equal.
    """
    last = F.max(F.struct("timestamp", "partition", "offset", "Unit_Price_INR_double"))
    started = named_rows(clean).withColumn("started", F.current_timestamp())
    return started.groupBy(F.col("Product_Name").alias("product_name")).agg(
        F.min("timestamp").alias("first_sold_at"), F.max("timestamp").alias("last_sold_at"), F.count("*").alias("row_count"),
        F.sum(F.col("Quantity_int").cast("long")).alias("units"), last["Unit_Price_INR_double"].alias("last_price"),
        (F.min("started") == F.max("started")).alias("is_new"))


class LiveProducts:
    """The stream of product versions under ``root``; a restart goes on from its checkpoint there.

    Spark fixes the number of state partitions when a stream first starts: ``state_partitions``, or one
    for each core of the cluster. ``batches_per_merge`` small folders are merged into one, by default a
    day of 5-second batches.
    """

    def __init__(self, root: str, state_partitions: int | None = None, batches_per_merge: int = BATCHES_PER_DAY):
        self.root = root.rstrip("/")
        self.state_partitions = state_partitions
        self.versions = BatchTable(f"{self.root}/versions", VERSIONS, lambda n: n // batches_per_merge, latest_versions)
        self.merges = BackgroundMerges([self.versions])

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the products that a micro-batch touched; a repeated micro-batch replaces its own rows."""
        new = F.when(F.col("is_new"), F.lit(batch_id).cast("long"))
        changed.withColumn("new_in_batch", new).drop("is_new").write.mode("overwrite").parquet(
            f"{self.versions.path}/batch_id={batch_id}")
        self.merges(changed.sparkSession, [batch_id])

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start the streaming query over ``messages``, a streaming frame of topic rows."""
        spark, setting = messages.sparkSession, "spark.sql.shuffle.partitions"
        classified = classify_messages(payload_positions(messages), extra=("timestamp",), keep_payload=False)
        clean = clean_from_classified(classified, keep=("partition", "offset", "timestamp"))
        writer = (product_state(clean).writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/checkpoint")
                  .foreachBatch(self.write).trigger(**(trigger or {"availableNow": True})))
        before = spark.conf.get(setting)
        spark.conf.set(setting, str(self.state_partitions or spark.sparkContext.defaultParallelism))
        try:
            return writer.start()
        finally:
            spark.conf.set(setting, before)

    def read(self, spark: SparkSession) -> DataFrame:
        """The live row of every product, and in new_in_batch the micro-batch that announced it."""
        return self.versions.read(spark).drop("batch_id")
