"""Erasure of customers' personal data from stored sales and rejected messages.

A clean sale keeps its figures and loses the customer id and the review text. A rejected message cannot be
cleared field by field, so it is deleted when it mentions the customer anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.plans.inputs import classified_messages, clean_rows
from salestream.streaming.parts import PartTable
from salestream.streaming.workspace import new_run_dir

BUSINESS_CUSTOMERS = tuple(f"CUST{number:09d}" for number in range(1, 21))
PARTS = 64


def customer_key(customer: Column) -> Column:
    """The id without surrounding white space, A-Z in lower case."""
    return F.translate(F.regexp_replace(customer, r"(?U)^\s+|\s+\z", ""), ascii_uppercase, ascii_lowercase)


def part_of(key: Column, parts: int) -> Column:
    """The part of a row: that of its key, so that one customer's rows lie together; rows without a key are spread."""
    return F.pmod(F.when(key != "", F.xxhash64(key)).otherwise(F.xxhash64("partition", "offset")), F.lit(parts)).cast("int")


def store_sales(path: str, clean: DataFrame, parts: int = PARTS) -> PartTable:
    """Clean sales stored by customer; an erasure rewrites whole parts, so more parts mean less to rewrite."""
    table = PartTable(path, clean.schema)
    table.append(clean, part_of(customer_key(F.col("Customer_ID")), parts))
    return table


def store_quarantine(path: str, rejected: DataFrame, parts: int = PARTS) -> PartTable:
    """Rejected messages stored by the first customer id in their payload."""
    table = PartTable(path, rejected.schema)
    table.append(rejected, part_of(F.lower(F.regexp_extract("payload", "(?i)cust[0-9]+", 0)), parts))
    return table


def erase_customers(spark: SparkSession, sales: PartTable, quarantine: PartTable, customers: Iterable[str]) -> list[str]:
    """Erase the customers from both tables; repeating it, also after a stop, changes nothing more.

    Only parts that hold their data are rewritten. The replaced parts are deleted if these table objects wrote
    them; the erasure is complete once those returned, which earlier runs wrote, are deleted too.
    """
    ids = sorted({x.strip() for x in customers})
    if "" in ids:
        raise ValueError("a customer id is blank")
    if ids:
        lower = str.maketrans(ascii_uppercase, ascii_lowercase)
        theirs = F.coalesce(customer_key(F.col("Customer_ID")).isin([x.translate(lower) for x in ids]), F.lit(False))
        sales.rewrite(spark, theirs, lambda rows: rows.withColumns(
            {name: F.when(~theirs, F.col(name)) for name in ("Customer_ID", "Review_Text")}))
        mentioned = F.coalesce(F.col("payload").rlike("(?i)" + "|".join(map(re.escape, ids))), F.lit(False))
        quarantine.rewrite(spark, mentioned, lambda rows: rows.where(~mentioned))
    return sales.clear_replaced(spark) + quarantine.clear_replaced(spark)


def customer_erasure_job(spark: SparkSession, tables_dir: str, customers: Iterable[str] = BUSINESS_CUSTOMERS) -> DataFrame:
    """Store clean sales and quarantine of the topic, erase the customers from both, and read both back."""
    root = new_run_dir(spark, "customer_erasure")
    sales = store_sales(f"{root}/sales_clean", clean_rows(spark, tables_dir))
    rejected = classified_messages(spark, tables_dir).where(F.col("reason").isNotNull())
    quarantine = store_quarantine(f"{root}/quarantine", rejected.select("partition", "offset", "payload", "reason"))
    erase_customers(spark, sales, quarantine, customers)
    kept = sales.read(spark).select(F.lit("sales_clean").alias("stored_in"), "partition", "offset",
                                    F.col("Customer_ID").alias("customer_id"), F.col("Review_Text").alias("content"))
    return kept.unionByName(quarantine.read(spark).select(
        F.lit("quarantine").alias("stored_in"), "partition", "offset", F.lit(None).cast("string").alias("customer_id"),
        F.col("payload").alias("content")))
