"""Typing and validation of order lines: the clean sales table.

A line is kept when it has an order id ("" counts), a quantity above zero after
truncation, a unit price above zero, a non-negative total and a real
``yyyy-MM-dd`` date; NaN counts as above every number. Kept lines have the
product name and customer id trimmed of surrounding spaces. No value can make
the job fail: every cast is lenient (see :mod:`salestream.functions.casts`).

Every input row gets either a place in the clean table or a rejection reason,
the first check it failed, so the clean table and the quarantine together hold
each input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.functions.casts import lenient_double, lenient_int, strict_date
from salestream.operators.parsing import looks_like_object, mentions_order_id, parse_sale_fields
from salestream.settings import CLEAN_FIELDS, CLEAN_TEXT_FIELDS, CLEAN_TYPED_FIELDS


def with_typed_fields(raw: DataFrame) -> DataFrame:
    """Add Quantity_int, Unit_Price_INR_double, Total_Sales_INR_double, Review_Rating_int, Order_Date."""
    return raw.withColumns({
        "Quantity_int": lenient_int(F.col("Quantity")),
        "Unit_Price_INR_double": lenient_double(F.col("Unit_Price_INR")),
        "Total_Sales_INR_double": lenient_double(F.col("Total_Sales_INR")),
        "Review_Rating_int": lenient_int(F.col("Review_Rating")),
        "Order_Date": strict_date(F.col("Date")),
    })


def _fails(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


def field_rejection() -> Column:
    """First failing field check of a typed row, or NULL when the row is clean."""
    return (F.when(F.col("Order_ID").isNull(), "order_id_null")
            .when(_fails(F.col("Quantity_int") > 0), "bad_quantity")
            .when(_fails(F.col("Unit_Price_INR_double") > 0), "bad_unit_price")
            .when(_fails(F.col("Total_Sales_INR_double") >= 0), "bad_total")
            .when(F.col("Order_Date").isNull(), "bad_date"))


def clean_columns() -> list[Column]:
    """The 15 clean columns in table order, with name and customer trimmed."""
    cols = []
    for name in CLEAN_FIELDS:
        c = F.col(name)
        if name in ("Product_Name", "Customer_ID"):
            c = F.trim(c).alias(name)
        cols.append(c)
    return cols


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once, before any later filter sees it.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the condition, so the regex-guarded casts
    would run again for every kept row. A generator over a one-element array is a
    boundary filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def classify_records(raw: DataFrame) -> DataFrame:
    """Typed rows with ``reason`` (NULL when clean), from rows of the 14 raw fields."""
    return evaluate_once(with_typed_fields(raw).withColumn("reason", field_rejection()))


def clean_records(raw: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Clean rows (``keep`` columns, then the 15 clean columns) from raw field rows."""
    classified = classify_records(raw)
    return classified.filter(F.col("reason").isNull()).select(*keep, *clean_columns())


def classify_messages(payloads: DataFrame, extra: tuple[str, ...] = ("timestamp",),
                      keep_payload: bool = True) -> DataFrame:
    """Every message with its clean text fields, typed fields and rejection ``reason``.

    ``payloads`` has ``partition``, ``offset``, ``payload`` and the ``extra``
    columns. The JSON parse runs only for messages that pass the two text tests;
    the others are rejected as 'not_object' or 'no_order_id_text'. Only the
    columns later steps can use leave this function (the payload only with
    ``keep_payload``), so the scan reads no more than that.
    """
    p = F.col("payload")
    prefilter = (F.when(p.isNull() | _fails(looks_like_object(p)), F.lit("not_object"))
                 .when(_fails(mentions_order_id(p)), F.lit("no_order_id_text")))
    staged = payloads.withColumn("text_reason", prefilter).withColumn(
        "json_text", F.when(F.col("text_reason").isNull(), p))
    payload = ("payload",) if keep_payload else ()
    parsed = parse_sale_fields(staged, payload="json_text",
                               keep=("partition", "offset", *extra, *payload, "text_reason"))
    typed = with_typed_fields(parsed)
    reason = F.coalesce(F.col("text_reason"), field_rejection()).alias("reason")
    return evaluate_once(typed.select("partition", "offset", *extra, *payload, *CLEAN_TEXT_FIELDS,
                                      *CLEAN_TYPED_FIELDS, reason))


def clean_from_classified(classified: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*keep, *clean_columns())


def clean_sales(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean sales table: partition, offset, ``extra`` columns and the 15 clean columns."""
    classified = classify_messages(payloads, extra=extra, keep_payload=False)
    return clean_from_classified(classified, keep=("partition", "offset", *extra))


def reject_quarantine(payloads: DataFrame) -> DataFrame:
    """Messages that do not become clean rows, with the payload and the first failed check."""
    classified = classify_messages(payloads, extra=())
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "payload", "reason")


__all__ = [
    "classify_messages", "classify_records", "clean_from_classified",
    "clean_records", "clean_sales", "reject_quarantine", "with_typed_fields",
]
