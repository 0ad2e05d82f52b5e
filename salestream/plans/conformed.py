"""One sales table for reporting from the topic and the export files, with every name spelled one way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.text import name_key
from salestream.plans.exports import csv_clean_sales
from salestream.plans.topic import dedup_clean_sales
from salestream.settings import CLEAN_FIELDS
from salestream.streaming.workspace import new_run_dir

UNIFIED = ("Customer_ID", "Product_Category", "Product_Name", "Payment_Method", "Delivery_Status", "State", "Country")


def all_sales(topic: DataFrame, exports: DataFrame) -> DataFrame:
    """source, position and clean columns of the topic's sales, and of export records that were not replayed onto it."""
    sent = topic.select(*(F.col(name).alias(f"sent_{name}") for name in CLEAN_FIELDS))
    same = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"sent_{name}")) for name in CLEAN_FIELDS))
    new = exports.join(sent, same, "left_anti")
    return topic.select(F.lit("topic").alias("source"), F.concat_ws("-", "partition", "offset").alias("position"), *CLEAN_FIELDS
                        ).unionByName(new.select(F.lit("export").alias("source"),
                                                 F.concat_ws("#", "file_name", "record_no").alias("position"), *CLEAN_FIELDS))


def usual_spellings(sales: DataFrame) -> DataFrame:
    """(field, delivered, became, row_count): the most frequent spelling for each delivered one; blank ones become NULL."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("delivered")) for name in UNIFIED)))
    counts = sales.select(each.alias("own")).select("own.*").filter(F.col("delivered").isNotNull()).groupBy(
        "field", "delivered").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = counts.withColumn("value_key", name_key(F.col("delivered")))
    usual = F.min(F.struct((-F.col("row_count")).alias("order"), "delivered")).alias("usual")
    chosen = keyed.groupBy("field", "value_key").agg(usual)
    became = F.when(F.col("value_key") != "", F.col("usual.delivered"))
    return keyed.join(chosen, ["field", "value_key"]).select("field", "delivered", became.alias("became"), "row_count")


def respelled(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """``sales`` with each unified column in its usual spelling; only spellings that change are looked up."""
    changed = spellings.filter(~F.col("delivered").eqNullSafe(F.col("became")))
    for name in UNIFIED:
        own = changed.filter(F.col("field") == name).select(F.col("delivered").alias(name), F.struct("became").alias("new"))
        value = F.when(F.col("new").isNotNull(), F.col("new.became")).otherwise(F.col(name))
        sales = sales.join(own, name, "left").withColumn(name, value).drop("new")
    return sales.select("source", "position", *CLEAN_FIELDS)


def store_conformed(sales: DataFrame, root: str) -> None:
    """Write ``root``/spellings, what each delivered spelling became, and ``root``/sales, the conformed table."""
    spark = sales.sparkSession
    sales.write.parquet(f"{root}/delivered")
    delivered = spark.read.schema(sales.schema).parquet(f"{root}/delivered")
    spellings = usual_spellings(delivered)
    spellings.write.partitionBy("field").parquet(f"{root}/spellings")
    respelled(delivered, spark.read.schema(spellings.schema).parquet(f"{root}/spellings")).write.parquet(f"{root}/sales")


def conformed_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed sales table over the whole topic and all export files."""
    root = new_run_dir(spark, "conformed")
    store_conformed(all_sales(dedup_clean_sales(spark, tables_dir), csv_clean_sales(spark, tables_dir)), root)
    return spark.read.parquet(f"{root}/sales")
