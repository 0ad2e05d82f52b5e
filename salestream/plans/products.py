"""The product master table: one row per product over the topic, the export files and the legacy store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.money import finite
from salestream.functions.text import name_key
from salestream.plans.exports import csv_clean_sales
from salestream.plans.inputs import clean_rows, read_table, reuse


def _most_frequent(counts: DataFrame, value: str) -> DataFrame:
    """(product_key, value): the value with the most rows, on a tie the first by code point."""
    best = F.min(F.struct((-F.col("row_count")).alias("order"), F.col(value))).alias("best")
    return counts.groupBy("product_key").agg(best).select("product_key", F.col(f"best.{value}").alias(value))


def product_master(sales: DataFrame, legacy_names: DataFrame) -> DataFrame:
    """Products with their usual spelling and category, sales period, median price and sources.

    ``sales`` has clean sales columns and ``on_topic``, false for export records;
    ``legacy_names`` has product_name. Spellings that differ only by case, white space or
    Unicode composition are one product. Rows are first counted per spelling, category, price
    and source, so a best-seller is small before it meets in one group.
    """
    price = F.when(finite(F.col("Unit_Price_INR_double")), F.col("Unit_Price_INR_double")).alias("price")
    sold = reuse(sales.filter(F.col("Product_Name").isNotNull())
                 .groupBy(F.col("Product_Name").alias("product_name"), F.col("Product_Category").alias("category"),
                          price, "on_topic")
                 .agg(F.count(F.lit(1)).alias("row_count"), F.min("Order_Date").alias("first_sold"),
                      F.max("Order_Date").alias("last_sold")))
    spellings = (sold.groupBy("product_name").agg(F.sum("row_count").alias("row_count"))
                 .unionByName(legacy_names.select("product_name", F.lit(0).cast("long").alias("row_count")))
                 .filter(F.col("product_name").isNotNull())
                 .groupBy("product_name").agg(F.sum("row_count").alias("row_count")))
    keys = reuse(spellings.withColumn("product_key", name_key(F.col("product_name"))).filter(F.col("product_key") != ""))
    rows = sold.join(keys.select("product_name", "product_key"), "product_name")
    facts = rows.groupBy("product_key").agg(
        F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"),
        F.bool_or("on_topic").alias("on_topic"), F.bool_or(~F.col("on_topic")).alias("in_exports"))
    categories = (rows.filter(F.col("category") != "").groupBy("product_key", "category")
                  .agg(F.sum("row_count").alias("row_count")))
    legacy = (legacy_names.select("product_name").distinct().join(keys, "product_name")
              .select("product_key", F.lit(True).alias("in_legacy")).distinct())
    absent = F.lit(False)
    return (_most_frequent(keys, "product_name").join(_most_frequent(categories, "category"), "product_key", "left")
            .join(facts, "product_key", "left").join(median_prices(rows), "product_key", "left")
            .join(legacy, "product_key", "left")
            .select("product_key", "product_name", "category", "first_sold", "last_sold", "median_price",
                    *[F.coalesce(name, absent).alias(name) for name in ("on_topic", "in_exports", "in_legacy")]))


def median_prices(rows: DataFrame) -> DataFrame:
    """(product_key, median_price): exact medians from rows of product_key, price and row_count."""
    prices = (rows.filter(F.col("price").isNotNull()).groupBy("product_key", "price")
              .agg(F.sum("row_count").alias("row_count")))
    whole = Window.partitionBy("product_key")
    up_to = whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = prices.select("product_key", "price", F.sum("row_count").over(up_to).alias("last"), "row_count",
                           F.sum("row_count").over(whole).alias("total"))
    # The middle places, counted from 1; they are the same one when the number of prices is odd.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = [(F.col("last") >= at) & (F.col("last") - F.col("row_count") < at) for at in (low, high)]
    middle = [F.max(F.when(hold, F.col("price"))) for hold in holds]
    return placed.groupBy("product_key").agg((middle[0] / 2 + middle[1] / 2).alias("median_price"))


def product_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product master over all clean sales, topic and exports, and the names of the legacy store."""
    columns = ["Product_Name", "Product_Category", "Unit_Price_INR_double", "Order_Date"]
    topic = clean_rows(spark, tables_dir).select(*columns, F.lit(True).alias("on_topic"))
    exports = csv_clean_sales(spark, tables_dir).select(*columns, F.lit(False).alias("on_topic"))
    return product_master(topic.unionByName(exports), read_table(spark, tables_dir, "legacy_new_products"))
