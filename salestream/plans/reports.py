"""Business reports over the clean sales of the whole topic.

Repeated deliveries count each time (see ``dedup_clean_sales`` for the
alternative). Text dimensions compare exactly and NULL is its own group. Revenue
is an exact decimal sum of finite totals rounded to cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.money import finite, revenue_sum
from salestream.plans.inputs import clean_rows, named_rows



def _units():
    return F.sum(F.col("Quantity_int").cast("long")).alias("units")


def _revenue():
    return revenue_sum(F.col("Total_Sales_INR_double")).alias("revenue")


def filter_clean(clean: DataFrame, predicate: Column) -> DataFrame:
    """Clean sales rows (a stored table or a plan) that match ``predicate``.

    On a stored Parquet table partitioned by batch, Catalyst pushes the predicate
    into the scan and prunes batch partitions.
    """
    return clean.filter(predicate)


def state_month(state: str, start: str, end: str) -> Column:
    """Orders of one state (exact text) with an order date in [start, end]."""
    return (F.col("State") == state) & F.col("Order_Date").between(dt.date.fromisoformat(start),
                                                                    dt.date.fromisoformat(end))


def exact_totals(clean: DataFrame, by: dict[str, str] | None = None, top_n: int | None = None) -> DataFrame:
    """Exact rows, units and revenue of clean sales grouped by ``by`` (output name -> column).

    With ``top_n``, only the groups with the most units are returned (ties by the
    group columns), which is the exact counterpart of the sketch rankings.
    """
    by = by or {"product_name": "Product_Name"}
    keys = [F.col(src).alias(name) for name, src in by.items()]
    totals = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), _units(), _revenue())
    if top_n is not None:
        totals = totals.orderBy(F.desc("units"), *by.keys()).limit(top_n)
    return totals


def query_clean_sales(spark: SparkSession, tables_dir: str, state: str = "Maharashtra",
                      start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Stored clean sales of one state with an order date in [start, end]."""
    return filter_clean(clean_rows(spark, tables_dir), state_month(state, start, end))


def query_exact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows, units and revenue per product name (NULL and "" are groups of their own)."""
    return exact_totals(clean_rows(spark, tables_dir))


def daily_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and revenue per order date and product category."""
    return (clean_rows(spark, tables_dir)
            .groupBy(F.col("Order_Date").alias("order_date"), F.col("Product_Category").alias("category"))
            .agg(F.count(F.lit(1)).alias("row_count"), _units(), _revenue()))


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, rows and revenue per month of order date and state."""
    return (clean_rows(spark, tables_dir)
            .groupBy(F.trunc("Order_Date", "month").alias("month"), F.col("State").alias("state"))
            .agg(F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("row_count"),
                 _revenue()))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, rows, revenue and revenue share per payment method."""
    clean = clean_rows(spark, tables_dir)
    per = clean.groupBy(F.col("Payment_Method").alias("payment_method")).agg(
        F.count_distinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("row_count"), _revenue())
    total = F.try_sum("revenue").over(Window.partitionBy())  # over one row for each payment method
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per.withColumn("revenue_share", share)


def delivery_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per category and delivery status, with the status's share of the category's rows."""
    per = (clean_rows(spark, tables_dir)
           .groupBy(F.col("Product_Category").alias("category"), F.col("Delivery_Status").alias("status"))
           .agg(F.count(F.lit(1)).alias("row_count"), _units()))
    cat = Window.partitionBy("category")
    return per.withColumn("row_share", F.col("row_count") / F.sum("row_count").over(cat))


def top_customers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n customers with the highest revenue (ties by customer id)."""
    per = (clean_rows(spark, tables_dir).filter(F.col("Customer_ID").isNotNull())
           .groupBy(F.col("Customer_ID").alias("customer_id"))
           .agg(F.count_distinct("Order_ID").alias("orders"), _units(), _revenue()))
    top = per.orderBy(F.desc("revenue"), "customer_id").limit(n)
    w = Window.orderBy(F.desc("revenue"), "customer_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "orders", "units", "revenue")


def product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, rated rows and mean rating per named product (ratings are not range-checked)."""
    return (named_rows(clean_rows(spark, tables_dir)).groupBy(F.col("Product_Name").alias("product_name"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("Review_Rating_int").alias("rated"),
                 F.avg("Review_Rating_int").alias("avg_rating")))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, revenue, customers and first order date per order id."""
    return (clean_rows(spark, tables_dir).groupBy(F.col("Order_ID").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("lines"), _units(), _revenue(),
                 F.count_distinct("Customer_ID").alias("customers"), F.min("Order_Date").alias("first_order_date")))


def product_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and rows per order date and named product: the event-time sales series."""
    return (named_rows(clean_rows(spark, tables_dir))
            .groupBy(F.col("Order_Date").alias("order_date"), F.col("Product_Name").alias("product_name"))
            .agg(F.count(F.lit(1)).alias("row_count"), _units()))


def total_mismatch_audit(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Clean rows whose total differs from quantity x unit price by more than ``tolerance``."""
    clean = clean_rows(spark, tables_dir)
    expected = F.col("Quantity_int").cast("double") * F.col("Unit_Price_INR_double")
    actual = F.col("Total_Sales_INR_double")
    rows = clean.select("partition", "offset", F.col("Order_ID").alias("order_id"),
                        expected.alias("expected"), actual.alias("actual"))
    return (rows.filter(finite(F.col("expected")) & finite(F.col("actual"))
                        & (F.abs(F.col("actual") - F.col("expected")) > tolerance))
            .withColumn("difference", F.col("actual") - F.col("expected")))
