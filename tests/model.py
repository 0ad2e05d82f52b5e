"""Plain-Python model of the order-line rules, used to check the Spark plans row by row."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

FIELDS = ["Order_ID", "Date", "Customer_ID", "Product_Category", "Product_Name", "Quantity", "Unit_Price_INR",
          "Total_Sales_INR", "Payment_Method", "Delivery_Status", "Review_Rating", "Review_Text", "State", "Country"]

_INT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", re.ASCII)
_DBL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", re.ASCII)
_SPECIAL = re.compile(r"[+-]?(inf|infinity)|nan", re.IGNORECASE)
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", re.ASCII)
_WS = " \t\n\r\x0b\x0c"


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(text: str) -> dict:
    try:
        obj = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    return {f: _text(obj.get(f)) for f in FIELDS}


def lenient_int(s):
    if s is None:
        return None
    s = s.strip(_WS)
    if not _INT.fullmatch(s):
        return None
    whole = s.split(".")[0]
    v = int(whole) if whole not in ("", "+", "-") else 0
    return v if -2**31 <= v < 2**31 else None


def lenient_double(s):
    if s is None:
        return None
    s = s.strip(_WS)
    if _DBL.fullmatch(s) or _SPECIAL.fullmatch(s):
        return float(s)
    return None


def strict_date(s):
    if s is None or not _DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _gt0(v):
    return v is not None and (math.isnan(v) or v > 0)


def _ge0(v):
    return v is not None and (math.isnan(v) or v >= 0)


def field_reason(raw: dict):
    """Typed values and the first failed field check (None when clean)."""
    typed = {
        "Quantity_int": lenient_int(raw["Quantity"]),
        "Unit_Price_INR_double": lenient_double(raw["Unit_Price_INR"]),
        "Total_Sales_INR_double": lenient_double(raw["Total_Sales_INR"]),
        "Review_Rating_int": lenient_int(raw["Review_Rating"]),
        "Order_Date": strict_date(raw["Date"]),
    }
    if raw["Order_ID"] is None:
        return typed, "order_id_null"
    if not (typed["Quantity_int"] is not None and typed["Quantity_int"] > 0):
        return typed, "bad_quantity"
    if not _gt0(typed["Unit_Price_INR_double"]):
        return typed, "bad_unit_price"
    if not _ge0(typed["Total_Sales_INR_double"]):
        return typed, "bad_total"
    if typed["Order_Date"] is None:
        return typed, "bad_date"
    return typed, None


def classify(value: bytes | None):
    """(reason, clean row or None) of one message."""
    text = decode(value)
    if text is None or not text.strip(" ").startswith("{"):
        return "not_object", None
    if '"Order_ID"' not in text:
        return "no_order_id_text", None
    raw = parse(text)
    typed, reason = field_reason(raw)
    if reason:
        return reason, None
    row = dict(raw)
    for k in ("Product_Name", "Customer_ID"):
        if row[k] is not None:
            row[k] = row[k].strip(" ")
    row.update(typed)
    return None, row


def day_batch(ts: dt.datetime) -> int:
    origin = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return math.floor((ts - origin).total_seconds() / 86400)


def hash_position(key: str, index: int, size: int) -> int:
    digest = hashlib.md5(f"{index}:{key}".encode("utf-8")).hexdigest()
    return int(digest[:15], 16) % size


def sequential_bloom(batches: list[tuple[int, list[str]]], bits: int, hashes: int, seed: list[str] = ()):
    """Test-then-insert, batch by batch, names in ascending order: the announced (batch, name) pairs."""
    filt = set()
    for name in seed:
        filt.update(hash_position(name, i, bits) for i in range(hashes))
    out = []
    for b, names in sorted(batches):
        for name in sorted(set(names)):
            pos = {hash_position(name, i, bits) for i in range(hashes)}
            if not pos <= filt:
                out.append((b, name))
                filt |= pos
    return out
