import json
import os
from glob import glob

import pyarrow.parquet as pq
import pytest

from helpers import model_clean, topic_rows, write_messages
from pyspark.sql import functions as F
from salestream.plans import erasure
from salestream.plans.inputs import classified_messages, clean_rows
from salestream.streaming.parts import PartTable
from salestream.streaming.workspace import new_run_dir


def test_whole_topic_against_the_model(spark, small_dir):
    ids = {x.lower() for x in erasure.BUSINESS_CUSTOMERS}
    payloads = {(m["partition"], m["offset"]): m["value"] for m in topic_rows(small_dir)}
    want = set()
    for key, (_, reason, row) in model_clean(small_dir).items():
        if reason is None:
            erased = (row["Customer_ID"] or "").strip().lower() in ids
            want.add(("sales_clean", *key, *((None, None) if erased else (row["Customer_ID"], row["Review_Text"]))))
        else:
            text = None if payloads[key] is None else payloads[key].decode("utf-8", "replace")
            if not any(x in (text or "").lower() for x in ids):
                want.add(("quarantine", *key, None, text))
    got = [tuple(r) for r in erasure.customer_erasure_job(spark, small_dir).collect()]
    assert len(got) == len(want) and set(got) == want


LINE = {"Order_ID": "O1", "Date": "2025-01-05", "Product_Name": "Lamp", "Quantity": "2", "Unit_Price_INR": "10",
        "Total_Sales_INR": "20", "Review_Text": "made up"}


@pytest.fixture()
def tables(spark, tables_dir):
    """Sales and rejected messages made up for the test, stored in parts."""
    customers = ["C.1", " c.1\t", "C.10", "Cx1", None, "", "C.2", "C.3"]
    lines = [LINE | {"Customer_ID": x} for x in customers]
    bad = [b'{"Order_ID": "O2", "Customer_ID": "c.1"', b"heartbeat", None, b"Cx1,C.2"]
    write_messages(tables_dir, [*(json.dumps(x).encode() for x in lines), *bad])
    root = new_run_dir(spark, "erasure")
    rejected = classified_messages(spark, tables_dir).where("reason is not null").select("partition", "offset", "payload")
    return (erasure.store_sales(f"{root}/sales", clean_rows(spark, tables_dir), 5),
            erasure.store_quarantine(f"{root}/rejected", rejected, 5))


def contents(spark, table, *columns):
    return sorted(map(tuple, table.read(spark).select("offset", *columns).collect()))


def files(table):
    return set(glob(f"{table.path.removeprefix('file:')}/rows-*/part=*/*.parquet"))


def test_only_their_rows_change_and_no_old_copy_stays(spark, tables):
    sales, rejected = tables
    before, stored = contents(spark, sales, "Customer_ID", "Review_Text", "Quantity_int"), files(sales)
    assert erasure.erase_customers(spark, sales, rejected, ["C.1"]) == []
    want = [(n, None, None, 2) if n < 2 else (n, *rest) for n, *rest in before]
    assert contents(spark, sales, "Customer_ID", "Review_Text", "Quantity_int") == want
    assert contents(spark, rejected, "payload") == [(9, "heartbeat"), (10, None), (11, "Cx1,C.2")]
    found = [x for path in files(sales) for x in pq.ParquetFile(path).read().column("Customer_ID").to_pylist()]
    assert sorted(map(str, found)) == sorted(str(x) for _, x, *_ in want)
    assert stored & files(sales), "parts without their data stay as they are"
    now = files(sales) | files(rejected)
    erasure.erase_customers(spark, sales, rejected, [" c.1 "])
    erasure.erase_customers(spark, sales, rejected, [])
    assert files(sales) | files(rejected) == now, "a second run changes nothing"
    with pytest.raises(ValueError):
        erasure.erase_customers(spark, sales, rejected, ["C.2", " "])


def test_a_stop_loses_nothing_and_a_later_run_names_what_it_may_not_delete(spark, tables):
    sales, rejected = tables
    before = contents(spark, sales, "Customer_ID")

    class Stops(PartTable):
        def _commit(self, *_):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        erasure.erase_customers(spark, Stops(sales.path, sales.schema), rejected, ["C.1"])
    assert contents(spark, sales, "Customer_ID") == before
    later = PartTable(sales.path, sales.schema)
    left = erasure.erase_customers(spark, later, rejected, ["C.1"])
    assert contents(spark, later, "Customer_ID") == [(n, None if n < 2 else x) for n, x in before]
    held = {os.path.dirname(path) for path in files(sales)
            if any("c.1" == str(x).strip().lower() for x in pq.ParquetFile(path).read().column("Customer_ID").to_pylist())}
    assert held and held <= {x.removeprefix("file:") for x in left}
    assert erasure.erase_customers(spark, sales, rejected, ["C.1"]) != left, "the object that wrote them deletes them"
    assert not held & {os.path.dirname(path) for path in files(sales)}


def test_a_table_can_lose_all_its_rows(spark):
    rows = spark.createDataFrame([(0, n, "x") for n in range(3)], "partition int, offset long, payload string")
    table = PartTable(f"{new_run_dir(spark, 'parts')}/table", rows.schema)
    assert table.read(spark).count() == 0
    table.append(rows, F.lit(1))
    table.append(rows.limit(0), F.lit(1))
    assert table.rewrite(spark, F.lit(True), lambda x: x.where("false")) == 1
    assert table.read(spark).count() == 0 and table.clear_replaced(spark) == [] and not files(table)
