"""From topic payloads to the 14 raw order-line fields.

Two cheap text tests run before any JSON parsing: the payload, with surrounding
spaces removed, must start with ``{`` and must contain the quoted key
``"Order_ID"``. Kept payloads are parsed with a fixed schema of 14 strings, so
missing keys give NULL, unknown keys are ignored and JSON numbers keep their
text. A payload that is not exactly one complete object gives NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestream.settings import RAW_FIELDS

# A bare number, as JSON writes it, as the value of one of the given keys.
BARE_NUMBER = r'([{,]\s*"(?:%s)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'

# Stands in every text that BARE_NUMBER matches and takes a fraction of its time; a producer that quotes all values sends hardly any.
NUMBER_AFTER_COLON = r":\s*-?[0-9]"


def looks_like_object(payload: Column) -> Column:
    """Starts with '{' once leading and trailing spaces (U+0020 only) are removed."""
    return F.trim(payload).startswith("{")


def mentions_order_id(payload: Column) -> Column:
    """Contains the quoted key text, case-sensitive, anywhere."""
    return payload.contains('"Order_ID"')


def sale_struct(payload: Column, fields: tuple[str, ...] = RAW_FIELDS) -> Column:
    """The raw text ``fields`` of a payload as one struct; NULL unless it is exactly one complete object."""
    quoted = F.when(payload.rlike(NUMBER_AFTER_COLON),
                    F.regexp_replace(payload, BARE_NUMBER % "|".join(fields), '$1"$2"')).otherwise(payload)
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in fields])
    # Between brackets, text after the object or a second object is an error or a second element.
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(schema),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = payload.endswith("}") | payload.rlike(r"\}\s*\z")  # few payloads need the pattern
    return F.get(F.get(F.filter(F.array(found), lambda x: whole & (F.size(x) == 1)), F.lit(0)), F.lit(0))


def parse_sale_fields(df: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``payload`` into the 14 raw fields, keeping the ``keep`` columns in front.

    The parse runs once per row: the struct is expanded with ``inline`` rather
    than by field references, which Catalyst would copy into every later
    predicate and so parse the same text several times.
    """
    parsed = sale_struct(F.col(payload))
    null_sale = F.struct(*[F.lit(None).cast("string").alias(n) for n in RAW_FIELDS])
    return df.select(*keep, F.inline(F.array(F.coalesce(parsed, null_sale))))


def parse_messages(payloads: DataFrame) -> DataFrame:
    """Kept messages with their position and the 14 raw fields.

    ``payloads`` has ``partition``, ``offset`` and ``payload`` (decoded text).
    """
    kept = payloads.filter(looks_like_object(F.col("payload")) & mentions_order_id(F.col("payload")))
    return parse_sale_fields(kept, keep=("partition", "offset"))
