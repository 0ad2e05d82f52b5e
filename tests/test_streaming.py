import json
import re

import pytest

from helpers import message_stream, write_messages
from salestream.streaming.sales_job import SalesStreamJob
from salestream.streaming.workspace import new_run_dir
from salestream.plans.inputs import clean_rows, table_path
from salestream.sources.topic import read_topic_table

# A made-up order line for the tests.
BASE = {"Order_ID": "O1", "Date": "2025-01-05", "Customer_ID": "C1", "Product_Category": "Home",
        "Product_Name": "Lamp", "Quantity": "2", "Unit_Price_INR": "10.50", "Total_Sales_INR": "21.00",
        "Payment_Method": "UPI", "Delivery_Status": "Delivered", "Review_Rating": "5",
        "Review_Text": "Worth", "State": "Goa", "Country": "India"}

# (day, product, quantity): a small stream with a trimmed duplicate name, blank and NULL names,
# an all-invalid day and a product that comes back after a gap.
SALES = [(0, "Lamp", 2), (0, " Lamp ", 3), (0, "Pen", 4), (1, "Pen", 3), (1, "Mug", 5), (1, " ", 9),
         (1, None, 9), (2, "Cup", 0), (3, "Mug", 1), (4, "Bowl", 7), (5, "Lamp", 1), (5, "Vase", 12)]


def _messages():
    out = []
    for day, name, qty in SALES:
        d = dict(BASE, Product_Name=name, Quantity=str(qty))
        out.append((day, json.dumps(d).encode()))
    return out


def test_epoch_ids_as_batches(spark, tables_dir):
    write_messages(tables_dir, _messages())
    root = new_run_dir(spark, "epochs")
    stream = message_stream(spark, tables_dir, f"{root}/replay", 2)
    # Without a batch column each micro-batch (two days here) is one batch, numbered by epoch.
    messages = stream.drop("batch_id")
    job = SalesStreamJob(f"{root}/job")
    job.start(messages, batch_column=None).awaitTermination()
    stats = {r["batch_id"]: r["top10_products_approx"] for r in job.read(spark, "sales_stats").collect()}
    assert stats == {0: "Pen:7, Lamp:5, Mug:5", 1: "Pen:7, Mug:6, Lamp:5",
                     2: "Vase:12, Bowl:7, Pen:7, Lamp:6, Mug:6"}
    new = sorted((r["batch_id"], r["product_name"]) for r in job.read(spark, "sales_new_products").collect())
    assert new == [(0, "Lamp"), (0, "Mug"), (0, "Pen"), (2, "Bowl"), (2, "Vase")]


def test_cached_aggregates_are_dealt_to_tasks_by_a_shuffle(spark, tables_dir, tmp_path):
    """A task that reads many shuffle partitions of an aggregate would hold a hash table for each."""
    plans = []

    class Watched(SalesStreamJob):
        def _ranking(self, units, prior, batch_ids, state, kept):
            ranked = super()._ranking(units, prior, batch_ids, state, kept)
            plans.extend(df._jdf.queryExecution().analyzed().toString() for df in (units, kept[-2]))
            return ranked

    write_messages(tables_dir, _messages())
    messages = read_topic_table(spark, table_path(tables_dir, "sale_messages"))
    Watched(str(tmp_path / "job"), outputs=("sales_stats",)).run_batch(messages, 0, batch_column=None)
    assert len(plans) == 2 and not any(re.search(r"Repartition \d+, false", plan) for plan in plans)
