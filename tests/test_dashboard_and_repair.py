import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from helpers import message_stream, topic_rows, write_messages
from model import classify
from salestream.plans.repairs import repair_quarantine, repair_rejected_job, store_sales
from salestream.plans.inputs import classified_messages
from salestream.settings import CLEAN_FIELDS
from salestream.streaming.dashboard import DashboardFeed
from salestream.streaming.workspace import new_run_dir

# A made-up order line for the tests.
LINE = {"Order_ID": "O1", "Date": "2025-01-05", "Customer_ID": "C1", "Product_Category": "Home", "Product_Name": "Lamp",
        "Quantity": "2", "Unit_Price_INR": "10.50", "Total_Sales_INR": "21.00", "State": "Goa", "Country": "India"}


def _expected_feed(tables_dir):
    rows = defaultdict(lambda: [set(), 0, 0, Decimal("0.00")])
    for m in topic_rows(tables_dir):
        reason, row = classify(m["value"])
        if reason:
            continue
        hour = m["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        total = row["Total_Sales_INR_double"]
        for tile, value in (("all", None), ("category", row["Product_Category"]), ("state", row["State"])):
            figures = rows[hour, tile, value]
            figures[0].add(row["Order_ID"])
            figures[1] += 1
            figures[2] += row["Quantity_int"]
            if abs(total) < float("inf"):
                figures[3] += Decimal(repr(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return {key: (len(v[0]), *v[1:]) for key, v in rows.items()}


def _feed(df):
    rows = df.selectExpr("date_format(hour_start, 'yyyy-MM-dd HH') AS hour", "*").collect()
    found = {(dt.datetime.strptime(r.hour, "%Y-%m-%d %H"), r.tile, r.value): (r.orders, r.row_count, r.units, r.revenue)
             for r in rows}
    assert len(found) == len(rows)
    return found


def test_feed_after_restart_and_repeated_batch(spark, tables_dir):
    lines = [(day, json.dumps(dict(LINE, Order_ID=order, State=state)).encode())
             for day, order, state in ((0, "A", "Goa"), (0, "A", None), (1, "B", "Goa"), (1, "B", "goa"), (2, "C", ""))]
    write_messages(tables_dir, lines)
    messages = spark.read.parquet(os.path.join(tables_dir, "sale_messages.parquet"))
    root = new_run_dir(spark, "feed")
    first = DashboardFeed(root)
    for epoch, offsets in enumerate(([0, 2], [1], [4])):
        first.process(messages.filter(messages["offset"].isin(offsets)), epoch)
    again = DashboardFeed(root)
    again.process(messages.filter("offset = 4"), 2)
    again.process(messages.filter("offset = 3"), 3)
    again.process(messages.filter("offset < 0"), 4)
    assert _feed(again.read(spark)) == _expected_feed(tables_dir)


def test_feed_follows_a_stream(spark, tables_dir):
    write_messages(tables_dir, [(day, json.dumps(dict(LINE, Order_ID=str(day // 2))).encode()) for day in range(4)] + [(4, None)])
    root = new_run_dir(spark, "feed")
    feed = DashboardFeed(f"{root}/feed")
    assert feed.read(spark).count() == 0
    feed.start(message_stream(spark, tables_dir, f"{root}/replay", 2)).awaitTermination()
    assert _feed(feed.read(spark)) == _expected_feed(tables_dir)


def test_repairs_only_slips_of_format(spark, tables_dir):
    def line(**changes):
        return json.dumps({**LINE, **changes}, ensure_ascii=False)
    lower = json.dumps({("order_id" if k == "Order_ID" else k): v for k, v in LINE.items()})
    day = dt.date(2025, 1, 5)
    cases = [  # payload, the row's date if it is mended
        (line(), None), (f"\t{line()}\r\n", day), (f" [ {line()} ]\n", day), (f"[{line()},{line()}]", None),
        (f"[[{line()}]]", None), (lower, day), (lower.replace('"O1"', "17"), day), (lower[:-1] + ', "Order_ID": null}', None),
        (line(Quantity="1,000"), day), (line(Unit_Price_INR="₹2,499.00"), day), (line(Total_Sales_INR="₹ 5"), day),
        (line(Quantity="0"), None), (line(Date="5/1/2025"), day), (line(Date="2025-1-5"), day),
        (line(Date="2025-01-05 10:30"), day), (line(Date="31/02/2025"), None), (line(Date="1/31/2025"), None),
        (line(Date=" 2025-01-05"), None), (line(Quantity="1e2"), None), (line()[:-1], None), ("", None), ("[]", None)]
    write_messages(tables_dir, [*(text.encode() for text, _ in cases), None])
    got = {r.offset: r for r in repair_rejected_job(spark, tables_dir).collect()}
    assert {k: r.Order_Date for k, r in got.items()} == {i: d for i, (_, d) in enumerate(cases) if d}
    assert got[6].Order_ID == "17" and got[8].Quantity_int == 1000 and got[9].Unit_Price_INR_double == 2499
    assert got[12].Date == "5/1/2025" and got[12].reason == "bad_date" and got[1].reason == "not_object"


def test_second_repair_adds_nothing(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    root = new_run_dir(spark, "repair")
    store_sales(classified_messages(spark, d), root)
    rejected = spark.read.parquet(f"{root}/quarantine/0").count()
    clean = spark.read.parquet(f"{root}/clean").count()
    assert repair_quarantine(spark, root) == 1
    added = spark.read.parquet(f"{root}/clean").count() - clean
    assert added > 0 and spark.read.parquet(f"{root}/quarantine/1").count() == rejected - added
    assert repair_quarantine(spark, root) == 2
    table = spark.read.parquet(f"{root}/clean")
    assert table.count() == clean + added and set(CLEAN_FIELDS) < set(table.columns)
