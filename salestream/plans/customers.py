"""What customers do over time and what they buy together, and the spellings that split reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.money import revenue_sum
from salestream.functions.text import name_key
from salestream.plans.inputs import clean_rows, named_rows, reuse
from salestream.streaming.workspace import stored

REPORT_FIELDS = ("Product_Category", "Payment_Method", "State")


def category_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories, payment methods and states stored in spellings that differ only by case, white space or composition."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in REPORT_FIELDS]))
    values = clean_rows(spark, tables_dir).select(each.alias("v")).select("v.*").filter(F.col("name").isNotNull())
    counted = values.groupBy("field", "name").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counted.withColumn("value_key", name_key(F.col("name"))).filter(F.col("value_key") != "")
    return (keyed.groupBy("field", "value_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("row_count"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.col("variants") >= 2))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase and month after it: customers who bought, their share of the cohort, and revenue."""
    clean = clean_rows(spark, tables_dir).filter(F.col("Customer_ID") != "")
    months = clean.groupBy("Customer_ID", F.trunc("Order_Date", "month").alias("month")).agg(
        revenue_sum(F.col("Total_Sales_INR_double")).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("Customer_ID"))  # one row for each of a customer's months
    placed = months.withColumn("cohort_month", cohort).withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("int"))
    known = F.count("revenue") == F.count(F.lit(1))
    sums = placed.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("customers"), F.when(known, F.try_sum("revenue")).cast("decimal(38,2)").alias("revenue"))
    whole = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return sums.select("cohort_month", "months_after", "customers", (F.col("customers") / whole).alias("retention"), "revenue")


def products_bought_together(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (lift).

    A caller that already holds the clean rows of the topic gives them as ``clean``, and they are not parsed again.
    """
    named = named_rows(clean_rows(spark, tables_dir) if clean is None else clean).filter(F.col("Order_ID") != "")
    items = reuse(named.select(F.col("Order_ID").alias("order_id"), F.col("Product_Name").alias("product")).distinct())
    orders = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (items.withColumnRenamed("product", "product_a")
             .join(items.withColumnRenamed("product", "product_b"), "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    pairs = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    every = items.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * every.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def month_sketches(clean: DataFrame, lg_entries: int = 13) -> DataFrame:
    """(subject, month, sketch): one theta sketch of the distinct products and one of the customers of each month.

    2^13 entries give a relative standard error of 1.1%.
    """
    subjects = F.explode(F.array(*(F.struct(F.lit(name).alias("subject"), F.col(column).alias("value"))
                                   for name, column in (("product", "Product_Name"), ("customer", "Customer_ID")))))
    values = clean.select(F.trunc("Order_Date", "month").alias("month"), subjects.alias("own")).select("month", "own.*")
    return values.filter(F.col("value") != "").groupBy("subject", "month").agg(
        F.theta_sketch_agg("value", lg_entries).alias("sketch"))


def months_in_common(sketches: DataFrame, lg_entries: int = 13) -> DataFrame:
    """For any two months of a subject, the distinct values of each, of both and of either, from the sketches alone."""
    a, b = (sketches.select("subject", F.col("month").alias(f"month_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    pairs = a.join(b, "subject").filter(F.col("month_a") < F.col("month_b"))
    both, either = F.theta_intersection("sketch_a", "sketch_b"), F.theta_union("sketch_a", "sketch_b", lg_entries)
    estimates = {"in_a": F.col("sketch_a"), "in_b": F.col("sketch_b"), "in_both": both, "in_either": either}
    return pairs.select("subject", "month_a", "month_b", *(F.theta_sketch_estimate(x).alias(name) for name, x in estimates.items()))


def months_in_common_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products and customers any two months have in common, by the order dates of all clean sales."""
    return months_in_common(stored(month_sketches(clean_rows(spark, tables_dir)), "month_sketches"))
