"""Text helpers: product-name keys, report lines and the stored top-ten text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(names: Column) -> Column:
    """NFC form, Unicode lower case, white space trimmed and inner runs collapsed.

    Spark has no Unicode normalization function, so this one step runs in an
    Arrow-batched Python UDF; callers apply it to distinct names, not to rows.
    The function is defined here so that it ships with the task by value.
    """
    def fold(batch: pd.Series) -> pd.Series:
        def one(name):
            if name is None:
                return None
            return " ".join(unicodedata.normalize("NFC", name).lower().split())
        return batch.map(one)

    return F.pandas_udf(fold, "string")(names)


def row_line(*names: str, cols: list[Column] | None = None) -> Column:
    """Values as text joined by " | ", NULL written as ``null``.

    ``cols`` optionally gives the expressions for ``names`` (such as trimmed fields).
    """
    exprs = cols if cols is not None else [F.col(n) for n in names]
    return F.concat_ws(" | ", *[F.coalesce(c.cast("string"), F.lit("null")) for c in exprs])


def split_top_text(text: Column) -> Column:
    """Entries of a stored top-ten text "name:units, name:units".

    Entries are split at ", " only after a ':' and digits, since names may
    themselves contain ", " or ':'. Returns array<struct<product_name, units>>.
    """
    marked = F.regexp_replace(text, r"(:[0-9]+), ", "$1\u0000")
    parts = F.filter(F.split(marked, "\u0000"), lambda s: s != "")
    return F.transform(parts, lambda e: F.struct(
        F.regexp_extract(e, r"(?s)^(.*):([0-9]+)$", 1).alias("product_name"),
        F.regexp_extract(e, r"(?s)^(.*):([0-9]+)$", 2).cast("long").alias("units")))
