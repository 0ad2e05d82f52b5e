import datetime as dt
import json
import statistics
import unicodedata
from collections import Counter

from helpers import model_clean, write_messages
from salestream.plans import products, redelivered

# Made-up order lines for the tests.
LINE = {"Order_ID": "O1", "Date": "2025-01-05", "Customer_ID": "C1", "Product_Category": "Home",
        "Product_Name": "Lamp", "Quantity": "2", "Unit_Price_INR": "10.5", "Total_Sales_INR": "21",
        "Payment_Method": "UPI", "Delivery_Status": "Delivered", "Review_Rating": "5",
        "Review_Text": "Worth", "State": "Goa", "Country": "India"}


def test_product_master_merges_spellings(spark):
    day = dt.date(2025, 1, 1)
    nan = float("nan")
    sales = [("Lamp", "Home", 4.0, 0, True), ("lamp ", "Home", 1.0, 3, False), ("lamp ", "", 3.0, 1, True),
             ("Pen", None, nan, 2, False), ("", "Home", 1.0, 0, True), (None, "Home", 1.0, 0, True)]
    rows = [(n, c, p, day + dt.timedelta(days=d), t) for n, c, p, d, t in sales]
    frame = spark.createDataFrame(rows, "Product_Name string, Product_Category string, Unit_Price_INR_double double, "
                                        "Order_Date date, on_topic boolean")
    legacy = spark.createDataFrame([("LAMP",), ("Mug",), ("Mug",), (" ",)], "product_name string")
    got = {r.product_key: tuple(r)[1:] for r in products.product_master(frame, legacy).collect()}
    assert got == {
        "lamp": ("lamp ", "Home", day, day + dt.timedelta(days=3), 3.0, True, True, True),
        "pen": ("Pen", None, day + dt.timedelta(days=2), day + dt.timedelta(days=2), None, False, True, False),
        "mug": ("Mug", None, None, None, None, False, False, True)}


def test_product_master_of_the_stored_tables(spark, small_dir):
    got = {r.product_key: r for r in products.product_master_job(spark, small_dir).collect()}
    on_topic = {" ".join(unicodedata.normalize("NFC", row["Product_Name"]).lower().split())
                for _, reason, row in model_clean(small_dir).values() if reason is None and row["Product_Name"]}
    assert {k for k, r in got.items() if r.on_topic} == on_topic - {""}


def test_median_of_repeated_prices(spark):
    prices = {"a": [1.0, 1.0, 5.0], "b": [1.0, 2.0, 2.0, 9.0], "c": [1.0, 4.0], "d": [7.0]}
    rows = [(k, p, n) for k, v in prices.items() for p, n in Counter(v).items()]
    frame = spark.createDataFrame(rows, "product_key string, price double, row_count long")
    assert dict(map(tuple, products.median_prices(frame).collect())) == {k: statistics.median(v) for k, v in prices.items()}


def test_statistics_without_redeliveries(spark, tables_dir):
    pen = json.dumps(dict(LINE, Product_Name="Pen", Quantity="3")).encode()
    lamp = json.dumps(LINE).encode()
    write_messages(tables_dir, [(0, lamp), (0, lamp), (0, pen), (2, pen), (3, json.dumps(dict(LINE, Order_ID="O2")).encode())])
    got = sorted(tuple(r) for r in redelivered.dedup_batch_stats(spark, tables_dir).collect())
    assert got == [(0, 3, 1, 2, 2, 2, "Lamp:4, Pen:3", "Pen:3, Lamp:2"), (2, 1, 1, 5, 1, 0, "Pen:6, Lamp:4", "Pen:3, Lamp:2"),
                   (3, 1, 0, 5, 1, 1, "Lamp:6, Pen:6", "Lamp:4, Pen:3")]
