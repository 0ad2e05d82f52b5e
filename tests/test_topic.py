import json
import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import model_clean, write_messages
from model import FIELDS
from salestream.plans import topic

# A made-up order line for the tests; each case below edits one field of it.
BASE = {"Order_ID": "O1", "Date": "2025-01-05", "Customer_ID": "C1", "Product_Category": "Home",
        "Product_Name": "Lamp", "Quantity": "2", "Unit_Price_INR": "10.50", "Total_Sales_INR": "21.00",
        "Payment_Method": "UPI", "Delivery_Status": "Delivered", "Review_Rating": "5",
        "Review_Text": "Worth ₹21", "State": "Goa", "Country": "India"}

# Field edits and the expected outcome: None for a clean row, else the rejection reason.
FIELD_CASES = [
    ("Order_ID", None, "order_id_null"), ("Order_ID", "", None), ("Quantity", " 3 ", None), ("Quantity", 3, None),
    ("Quantity", "3.7", None), ("Quantity", "0.9", "bad_quantity"), ("Quantity", "0", "bad_quantity"),
    ("Quantity", "-3", "bad_quantity"), ("Quantity", "1e2", "bad_quantity"),
    ("Quantity", "2147483648", "bad_quantity"), ("Quantity", "abc", "bad_quantity"), ("Quantity", "+2", None),
    ("Unit_Price_INR", "0", "bad_unit_price"), ("Unit_Price_INR", "1,000", "bad_unit_price"),
    ("Unit_Price_INR", "1e2", None), ("Unit_Price_INR", "NaN", None), ("Unit_Price_INR", "₹499.00", "bad_unit_price"),
    ("Unit_Price_INR", "1d", "bad_unit_price"), ("Unit_Price_INR", 499.0, None),
    ("Total_Sales_INR", "0", None), ("Total_Sales_INR", "-0.01", "bad_total"), ("Total_Sales_INR", "", "bad_total"),
    ("Review_Rating", "n/a", None), ("Review_Rating", "99", None), ("Date", "2024-02-29", None),
    ("Date", "2025-02-30", "bad_date"), ("Date", "05/01/2025", "bad_date"), ("Date", "2025-1-5", "bad_date"),
    ("Date", "2025-01-05 10:00:00", "bad_date"), ("Date", "", "bad_date"), ("Product_Name", " Lamp ", None),
    ("Product_Name", "\tLamp", None), ("Product_Name", "  ", None), ("Product_Name", None, None),
]

# Made-up payloads, some deliberately malformed, that never become clean rows,
# with the check that rejects them.
MESSAGE_CASES = [
    (b"Order_ID,Date", "not_object"), (b'[{"Order_ID":"a"}]', "not_object"), (b'\t{"Order_ID":"a"}', "not_object"),
    (b'{"order_id":"a"}', "no_order_id_text"), (b'{"x":"Order_ID"}', "order_id_null"),
    (b'{"x":"\\"Order_ID\\""}', "no_order_id_text"), (b'{"Order_ID":"a","Quantity":', "order_id_null"),
    (b'{"Order_ID":"a","extra":1}', "bad_quantity"), (None, "not_object"), (b"", "not_object"),
]


def _payload(field, value):
    d = dict(BASE)
    d[field] = value
    return json.dumps(d, ensure_ascii=False).encode("utf-8")


def test_field_and_message_cases(spark, tables_dir):
    payloads = [_payload(f, v) for f, v, _ in FIELD_CASES] + [p for p, _ in MESSAGE_CASES]
    expected = [r for _, _, r in FIELD_CASES] + [r for _, r in MESSAGE_CASES]
    write_messages(tables_dir, payloads)
    clean = {r["offset"]: r for r in topic.clean_sales(spark, tables_dir).collect()}
    rejected = {r["offset"]: r["reason"] for r in topic.reject_quarantine(spark, tables_dir).collect()}
    for i, want in enumerate(expected):
        got = None if i in clean else rejected.get(i, "missing")
        assert got == want, (i, payloads[i], got, want)
    assert clean[2]["Quantity_int"] == 3 and clean[4]["Quantity_int"] == 3
    assert clean[14]["Unit_Price_INR_double"] == 100.0 and math.isnan(clean[15]["Unit_Price_INR_double"])
    assert clean[22]["Review_Rating_int"] is None and clean[23]["Review_Rating_int"] == 99
    names = {i: clean[i]["Product_Name"] for i in (30, 31, 32, 33)}
    assert names == {30: "Lamp", 31: "\tLamp", 32: "", 33: None}


def test_two_max_quantities_sum_to_long(spark, tables_dir):
    from salestream.plans.batches import product_quantity
    write_messages(tables_dir, [_payload("Quantity", "2147483647")] * 2)
    row = product_quantity(spark, tables_dir).collect()[0]
    assert row["qty_sum"] == 4294967294


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_matches_model(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    model = model_clean(d)
    clean = {(r["partition"], r["offset"]): r.asDict() for r in topic.clean_sales(spark, d).collect()}
    rejected = {(r["partition"], r["offset"]): r["reason"] for r in topic.reject_quarantine(spark, d).collect()}
    assert len(clean) + len(rejected) == len(model)
    for key, (_, reason, row) in model.items():
        if reason is None:
            got = clean[key]
            for f in ("Order_ID", "Date", "Customer_ID", "Product_Name", "Quantity_int", "Review_Rating_int",
                      "Order_Date", "State"):
                assert got[f] == row[f], (key, f, got[f], row[f])
            for f in ("Unit_Price_INR_double", "Total_Sales_INR_double"):
                assert got[f] == row[f] or (math.isnan(got[f]) and math.isnan(row[f])), (key, f)
        else:
            assert rejected[key] == reason, (key, rejected[key], reason)


def test_parse_keeps_raw_text(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    parsed = topic.parse_messages(spark, d)
    assert parsed.columns == ["partition", "offset", *FIELDS]
    model = model_clean(d)
    kept = {k for k, (_, reason, _) in model.items() if reason not in ("not_object", "no_order_id_text")}
    assert {(r["partition"], r["offset"]) for r in parsed.select("partition", "offset").collect()} == kept


def test_only_numbers_that_json_allows(spark, tables_dir):
    """Made-up payloads with bare values; what JSON does not allow makes the whole payload unreadable."""
    wrong = ["2025-01-05", "02", "2.", "1.2.3", "+2", ".5", "-", "1e", "--1"]
    right = ["499.00", "1e2", "0", "-0.5E+3", "20"]
    write_messages(tables_dir, [b'{"Order_ID": "A", "Date": %s, "Total_Sales_INR": 2}' % x.encode() for x in wrong + right])
    got = {r.offset: r for r in topic.parse_messages(spark, tables_dir).collect()}
    for i, text in enumerate(wrong + right):
        fields = [got[i][f] for f in FIELDS if got[i][f] is not None]
        assert fields == ([] if text in wrong else ["A", text, "2"]), text


def test_redelivery(spark, tables_dir):
    a = _payload("Order_ID", "A")
    b = _payload("Order_ID", "B")
    write_messages(tables_dir, [a, b, a, (1, a), None, b"", b""])
    dups = {r["first_offset"]: r.asDict() for r in topic.duplicate_messages(spark, tables_dir).collect()}
    assert set(dups) == {0} and dups[0]["copies"] == 3 and dups[0]["order_id"] == "A"
    kept = sorted(r["offset"] for r in topic.dedup_clean_sales(spark, tables_dir).collect())
    assert kept == [0, 1]


def test_reject_counts_cover_every_message(spark, data_root):
    d = os.path.join(data_root, "odd")
    counts = topic.reject_counts_per_batch(spark, d)
    total = counts.agg(F.sum("messages")).first()[0]
    assert total == spark.read.parquet(os.path.join(d, "sale_messages.parquet")).count()
