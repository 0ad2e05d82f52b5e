"""Stock levels at which products should be reordered, from their daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.batches import utc_date
from salestream.functions.text import name_key
from salestream.plans.inputs import named_rows, reuse
from salestream.plans.topic import first_deliveries

DELIVERY_DAYS = 7
SAFETY = 1.645  # standard deviations that cover 95% of cases


def daily_product_units(sales: DataFrame) -> DataFrame:
    """(product_key, day, units) on the UTC day each message came; spellings of a product count together."""
    per_name = reuse(named_rows(sales).groupBy("Product_Name", utc_date(F.col("timestamp")).alias("day")).agg(
        F.sum(F.col("Quantity_int").cast("long")).alias("units")))
    keys = per_name.select("Product_Name").distinct().withColumn("product_key", name_key(F.col("Product_Name")))
    return per_name.join(keys.filter(F.col("product_key") != ""), "Product_Name").groupBy("product_key", "day").agg(
        F.sum("units").alias("units"))


def reorder_points(daily: DataFrame, delivery_days: int = DELIVERY_DAYS, safety: float = SAFETY) -> DataFrame:
    """Per product: its days on sale, units, their mean and deviation a day, and the stock that outlasts a delivery.

    A product is on sale from its first day to the last day of any product. Days without a sale are
    not stored: mean and variance of the stored ones are merged with those of the missing zeros.
    """
    daily = reuse(daily)
    last_day = daily.agg(F.max("day")).scalar()
    sold = daily.groupBy("product_key").agg(
        F.min("day").alias("first_day"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("n"),
        F.avg("units").alias("mean"), F.var_pop("units").alias("variance"))
    sold = sold.withColumn("days", F.date_diff(last_day, F.col("first_day")) + 1)
    spread = F.col("n") * (F.col("variance") + F.col("mean") * F.col("mean") * (F.col("days") - F.col("n")) / F.col("days"))
    measured = sold.select("product_key", "first_day", "days", "units", (F.col("units") / F.col("days")).alias("mean_units"),
                           F.sqrt(spread / F.col("days")).alias("sd_units"))
    point = delivery_days * F.col("mean_units") + safety * F.col("sd_units") * delivery_days ** 0.5
    return measured.withColumn("reorder_point", point)


def stock_reorder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder point of every product on the topic."""
    return reorder_points(daily_product_units(first_deliveries(spark, tables_dir)))
