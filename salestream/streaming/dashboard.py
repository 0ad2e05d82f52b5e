"""A live sales feed: orders, units and revenue for each hour of arrival.

The feed has one row for the whole hour, one for each product category and one for each
state. Orders are counted exactly though their lines arrive apart, so the job keeps the
figures of every order under the day of its arrival. A micro-batch rewrites only the days
that it brings messages for, from the figures before it and its own lines, so late
messages count too, and a retried micro-batch gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.batches import day_batch
from salestream.functions.money import revenue_sum
from salestream.operators.cleaning import clean_sales
from salestream.sources.topic import payload_positions
from salestream.streaming.workspace import exists, remove

KEYS = ("day", "hour_start", "Product_Category", "State", "Order_ID")
FIGURES = ("row_count", "units", "revenue")
ORDERS_TABLE = ("hour_start timestamp, Product_Category string, State string, Order_ID string, row_count long, units long, "
                "revenue decimal(38,2), day long, epoch long")


def utc_hour(ts: Column) -> Column:
    """The full UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def added_up() -> list[Column]:
    """Sums of figures; revenue is NULL where a part of it is, since that part did not fit."""
    fits = F.count("revenue") == F.count("*")
    return [F.sum("row_count").alias("row_count"), F.sum("units").alias("units"),
            F.when(fits, F.try_sum("revenue").cast("decimal(38,2)")).alias("revenue")]


def order_figures(messages: DataFrame) -> DataFrame:
    """Figures of each order within an hour, category and state, from topic rows."""
    clean = clean_sales(payload_positions(messages), extra=("timestamp",))
    return clean.withColumns({"day": day_batch(F.col("timestamp")), "hour_start": utc_hour(F.col("timestamp"))}).groupBy(
        *KEYS).agg(F.count("*").alias("row_count"), F.sum(F.col("Quantity_int").cast("long")).alias("units"),
                   revenue_sum(F.col("Total_Sales_INR_double")).alias("revenue"))


def feed_rows(figures: DataFrame) -> DataFrame:
    """The feed: one row for each day, hour, tile and value."""
    tiles = F.array(F.struct(F.lit("all").alias("tile"), F.lit(None).cast("string").alias("value")),
                    F.struct(F.lit("category").alias("tile"), F.col("Product_Category").alias("value")),
                    F.struct(F.lit("state").alias("tile"), F.col("State").alias("value")))
    each = figures.select("day", "hour_start", "Order_ID", *FIGURES, F.inline(tiles))
    # Summing by order first spreads a busy hour over many tasks and leaves one row for each order.
    orders = each.groupBy("day", "hour_start", "tile", "value", "Order_ID").agg(*added_up())
    return orders.groupBy("day", "hour_start", "tile", "value").agg(F.count("*").alias("orders"), *added_up())


class DashboardFeed:
    """Keeps the feed under ``root``: ``feed`` by day, ``orders`` by day and micro-batch, and ``checkpoint``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._versions: dict[int, list[int]] | None = None  # micro-batches that wrote the orders of each day
        self._written: set[tuple[int, int]] = set()  # those of them that this object wrote

    def _load_versions(self, spark: SparkSession) -> None:
        """After a restart, find what is stored; a failed read stops the job."""
        self._versions = {}
        if exists(spark, f"{self.root}/orders"):
            stored = spark.read.parquet(f"{self.root}/orders").select("day", "epoch").distinct()
            for r in stored.orderBy("epoch").collect():
                self._versions.setdefault(r.day, []).append(r.epoch)

    def _write(self, rows: DataFrame, name: str, *by: str) -> None:
        rows.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(
            f"{self.root}/{name}")

    def _orders(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/orders/day={day}/epoch={epoch}" for day, epoch in versions.items()]
        read = spark.read.schema(ORDERS_TABLE).option("basePath", f"{self.root}/orders").parquet(*paths)
        return read.select(*KEYS, *FIGURES)

    def process(self, messages: DataFrame, epoch: int) -> None:
        """Add the topic rows of one micro-batch to the feed."""
        spark = messages.sparkSession
        if self._versions is None:
            self._load_versions(spark)
        new = order_figures(messages).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]  # calendar days of one micro-batch
            if not days:
                return
            earlier = {day: max(e for e in self._versions[day] if e < epoch) for day in days
                       if any(e < epoch for e in self._versions.get(day, ()))}
            merged = new
            if earlier:
                merged = new.unionByName(self._orders(spark, earlier)).groupBy(*KEYS).agg(*added_up())
            self._write(merged.withColumn("epoch", F.lit(epoch).cast("long")), "orders", "day", "epoch")
            self._write(feed_rows(self._orders(spark, dict.fromkeys(days, epoch))), "feed", "day")
        finally:
            new.unpersist()
        self._forget(spark, days, epoch)

    def _forget(self, spark: SparkSession, days: list[int], epoch: int) -> None:
        """Remove this object's orders that two later micro-batches replaced; the engine repeats only the latest one."""
        for day in days:
            self._written.add((day, epoch))
            own = sorted({*self._versions.get(day, ()), epoch})
            for old in own[:-2]:
                if (day, old) in self._written:
                    remove(spark, f"{self.root}/orders/day={day}/epoch={old}")
                    self._written.remove((day, old))
            self._versions[day] = own[-2:]

    def start(self, messages: DataFrame, trigger: dict | None = None,
              read_batch: Callable[[int], DataFrame] | None = None):
        """Follow a stream of topic rows; live runs pass ``trigger={"processingTime": "5 seconds"}``.

        With ``read_batch`` the stream only sets the pace, and ``read_batch(epoch)`` gives the rows.
        """
        def each(batch: DataFrame, epoch: int) -> None:
            self.process(read_batch(epoch) if read_batch else batch, epoch)

        writer = messages.writeStream.option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(each)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The feed as it stands; empty before the first sale."""
        schema = ("hour_start timestamp, tile string, value string, orders long, row_count long, units long, "
                  "revenue decimal(38,2)")
        if not exists(spark, f"{self.root}/feed"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, day long").parquet(f"{self.root}/feed").drop("day")
