"""Repair of rejected order lines whose only faults are slips of format.

A payload may be wrapped in white space or in an array of one object, and may spell the
order id key in lower case. Numbers may carry a rupee sign and thousands separators, and
dates a time of day, single digits or the day first. Once mended, a line is parsed, typed
and checked like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.operators.cleaning import clean_columns, evaluate_once, field_rejection, with_typed_fields
from salestream.operators.parsing import looks_like_object, sale_struct
from salestream.settings import RAW_FIELDS


def one_object(payload: Column) -> Column:
    """The payload without surrounding white space, and without the brackets of an array around it."""
    def bare(c: Column) -> Column:
        return F.regexp_replace(c, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return bare(F.regexp_replace(bare(payload), r"(?s)\A\[(.*)\]\z", "$1"))


def plain_number(c: Column) -> Column:
    return F.regexp_replace(c, "[₹,]", "")


def any_date(c: Column) -> Column:
    """A real day written yyyy-M-d or d/M/yyyy, whatever follows the first space."""
    day = F.substring_index(c, " ", 1)
    return (F.when(day.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(day, "yyyy-M-d"))
            .when(day.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(day, "d/M/yyyy")))


def repaired_sales(rejected: DataFrame) -> DataFrame:
    """Clean rows from the rejected messages that can be mended: partition, offset, reason and the 15 clean columns.

    ``rejected`` has partition, offset, payload and reason, the check that failed before.
    ``Date`` keeps the text that was delivered.
    """
    texts = rejected.select("partition", "offset", "reason", one_object(F.col("payload")).alias("text"))
    texts = evaluate_once(texts).filter(looks_like_object(F.col("text")))
    found = evaluate_once(texts.select(
        "partition", "offset", "reason", sale_struct(F.col("text")).alias("sale"),
        F.array_contains(F.json_object_keys("text"), "Order_ID").alias("has_id"),
        sale_struct(F.col("text"), ("order_id",))["order_id"].alias("lower_id"))).filter("sale IS NOT NULL")
    order_id = F.when(F.col("has_id"), F.col("sale.Order_ID")).otherwise(F.col("lower_id")).alias("Order_ID")
    raw = found.select("partition", "offset", F.col("reason").alias("first_reason"), order_id,
                       *[F.col(f"sale.{name}") for name in RAW_FIELDS if name != "Order_ID"])
    numbers = {name: plain_number(F.col(name)) for name in ("Quantity", "Unit_Price_INR", "Total_Sales_INR")}
    typed = with_typed_fields(raw.withColumns(numbers)).withColumn("Order_Date", any_date(F.col("Date")))
    checked = evaluate_once(typed.withColumn("reason", field_rejection()))
    return checked.filter(F.col("reason").isNull()).select(
        "partition", "offset", F.col("first_reason").alias("reason"), *clean_columns())
