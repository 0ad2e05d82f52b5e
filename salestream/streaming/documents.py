"""Output rows as keyed documents, so that a repeated write replaces documents instead of adding copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What identifies a record of each collection, also when its batch is processed again.
KEYS = {
    "sales_clean": ("partition", "offset"),
    "sales_rejected": ("partition", "offset"),
    "sales_new_products": ("product_name",),
    "sales_stats": ("batch_id",),
    "sales_distinct_running": ("batch_id",),
}


def keyed(rows: DataFrame, collection: str, column: str) -> DataFrame:
    """``rows`` with their document key in ``column``.

    Report lines have no key of their own: equal lines of a batch are one document.
    """
    fields = [F.col(name).cast("string") for name in KEYS.get(collection, ())]
    key = F.concat_ws("-", *fields) if fields else F.sha2(F.to_json(F.struct(*rows.columns)), 256)
    return rows.withColumn(column, key)


def as_documents(rows: DataFrame, collection: str) -> DataFrame:
    """(collection, doc_key, batch_id, document): every row as a JSON object under its column names."""
    body = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return keyed(rows, collection, "doc_key").select(F.lit(collection).alias("collection"), "doc_key", "batch_id",
                                                     body.alias("document"))
