"""Whole-table checks at sf0.01 against plain-Python totals over the model's clean rows."""

import collections
import datetime as dt
import decimal
import hashlib
import math
import os

import pyarrow.parquet as pq
import pytest

from helpers import model_clean, topic_rows
from salestream.plans import batches, forecast, legacy, reports, topic


@pytest.fixture(scope="module")
def mid(data_root):
    d = os.path.join(data_root, "sf0.01")
    model = model_clean(d)
    clean = [(b, row) for (b, reason, row) in model.values() if reason is None]
    return d, model, clean


def _cents(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return decimal.Decimal("0.00")
    return decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_reject_counts(spark, mid):
    d, model, _ = mid
    want = collections.Counter((b, reason or "clean") for (b, reason, _) in model.values())
    got = {(r["batch_id"], r["outcome"]): r["messages"] for r in topic.reject_counts_per_batch(spark, d).collect()}
    assert got == dict(want)


def test_batch_counts_and_first_batches(spark, mid):
    d, _, clean = mid
    rows = collections.Counter(b for b, _ in clean)
    assert {r["batch_id"]: r["clean_rows"] for r in batches.batch_row_count(spark, d).collect()} == dict(rows)
    names = collections.defaultdict(set)
    qty = collections.defaultdict(int)
    first = {}
    for b, r in clean:
        if r["Product_Name"] is not None:
            names[b].add(r["Product_Name"])
        if r["Product_Name"]:
            qty[(b, r["Product_Name"])] += r["Quantity_int"]
            first[r["Product_Name"]] = min(first.get(r["Product_Name"], b), b)
    got_u = {r["batch_id"]: r["unique_products"] for r in batches.exact_unique_products_per_batch(spark, d).collect()}
    assert got_u == {b: len(names.get(b, ())) for b in rows}
    got_q = {(r["batch_id"], r["product_name"]): r["qty_sum"] for r in batches.product_quantity(spark, d).collect()}
    assert got_q == dict(qty)
    got_f = {r["product_name"]: r["batch_id"] for r in batches.exact_new_products(spark, d).collect()}
    assert got_f == first


def test_money_reports(spark, mid):
    d, _, clean = mid
    by_state = collections.defaultdict(lambda: [set(), 0, decimal.Decimal("0.00")])
    by_pay = collections.defaultdict(lambda: [set(), 0, decimal.Decimal("0.00")])
    by_order = collections.defaultdict(lambda: [0, 0, decimal.Decimal("0.00"), set(), None])
    for _, r in clean:
        month = r["Order_Date"].replace(day=1)
        s = by_state[(month, r["State"])]
        s[0].add(r["Order_ID"])
        s[1] += 1
        s[2] += _cents(r["Total_Sales_INR_double"])
        p = by_pay[r["Payment_Method"]]
        p[0].add(r["Order_ID"])
        p[1] += 1
        p[2] += _cents(r["Total_Sales_INR_double"])
        o = by_order[r["Order_ID"]]
        o[0] += 1
        o[1] += r["Quantity_int"]
        o[2] += _cents(r["Total_Sales_INR_double"])
        if r["Customer_ID"] is not None:
            o[3].add(r["Customer_ID"])
        o[4] = r["Order_Date"] if o[4] is None else min(o[4], r["Order_Date"])
    got = {(r["month"], r["state"]): [r["orders"], r["row_count"], r["revenue"]]
           for r in reports.sales_by_state(spark, d).collect()}
    assert got == {k: [len(v[0]), v[1], v[2]] for k, v in by_state.items()}
    total = sum(v[2] for v in by_pay.values())
    got = {r["payment_method"]: (r["orders"], r["row_count"], r["revenue"], r["revenue_share"])
           for r in reports.payment_method_mix(spark, d).collect()}
    for k, v in by_pay.items():
        assert got[k][:3] == (len(v[0]), v[1], v[2])
        assert abs(got[k][3] - float(v[2] / total)) < 1e-12
    got = {r["order_id"]: [r["lines"], r["units"], r["revenue"], r["customers"], r["first_order_date"]]
           for r in reports.order_totals(spark, d).collect()}
    assert got == {k: [v[0], v[1], v[2], len(v[3]), v[4]] for k, v in by_order.items()}


def test_customers_ratings_and_filter(spark, mid):
    d, _, clean = mid
    cust = collections.defaultdict(lambda: [set(), 0, decimal.Decimal("0.00")])
    ratings = collections.defaultdict(lambda: [0, []])
    for _, r in clean:
        if r["Customer_ID"] is not None:
            c = cust[r["Customer_ID"]]
            c[0].add(r["Order_ID"])
            c[1] += r["Quantity_int"]
            c[2] += _cents(r["Total_Sales_INR_double"])
        if r["Product_Name"]:
            g = ratings[r["Product_Name"]]
            g[0] += 1
            if r["Review_Rating_int"] is not None:
                g[1].append(r["Review_Rating_int"])
    ranked = sorted(cust.items(), key=lambda kv: (-kv[1][2], kv[0]))[:100]
    want = [(i + 1, k, len(v[0]), v[1], v[2]) for i, (k, v) in enumerate(ranked)]
    got = [tuple(r) for r in reports.top_customers(spark, d).orderBy("rank").collect()]
    assert got == want
    got_r = {r["product_name"]: (r["row_count"], r["rated"], r["avg_rating"])
             for r in reports.product_ratings(spark, d).collect()}
    for k, (n, vals) in ratings.items():
        assert got_r[k][:2] == (n, len(vals))
        assert (got_r[k][2] is None and not vals) or abs(got_r[k][2] - sum(vals) / len(vals)) < 1e-9
    want_q = sorted(((r["Order_ID"], r["Product_Name"]) for _, r in clean
                    if r["State"] == "Maharashtra" and dt.date(2025, 3, 1) <= r["Order_Date"] <= dt.date(2025, 3, 31)), key=repr)
    got_q = sorted(((r["Order_ID"], r["Product_Name"]) for r in reports.query_clean_sales(spark, d).collect()),
                   key=repr)
    assert got_q == want_q


def test_redelivery_on_topic(spark, mid):
    d, model, _ = mid
    groups = collections.defaultdict(list)
    for m in topic_rows(d):
        if m["value"]:
            groups[hashlib.sha256(m["value"]).digest()].append(m)
    want = {}
    keep = set()
    for copies in groups.values():
        first = min(copies, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        keep.add((first["partition"], first["offset"]))
        if len(copies) >= 2:
            want[(first["partition"], first["offset"])] = len(copies)
    got = {(r["first_partition"], r["first_offset"]): r["copies"] for r in topic.duplicate_messages(spark, d).collect()}
    assert got == want
    clean_keys = {k for k, (_, reason, _) in model.items() if reason is None}
    got_d = {(r["partition"], r["offset"]) for r in topic.dedup_clean_sales(spark, d).collect()}
    assert got_d == clean_keys & keep


def test_catalogue_diff(spark, mid):
    d, _, clean = mid
    topic_names = {r["Product_Name"] for _, r in clean if r["Product_Name"]}
    legacy_names = {r["product_name"] for r in pq.read_table(os.path.join(d, "legacy_new_products.parquet")).to_pylist()}
    want = {(n, "topic_only") for n in topic_names - legacy_names} | {(n, "legacy_only") for n in legacy_names - topic_names}
    assert {tuple(r) for r in legacy.catalogue_diff_legacy(spark, d).collect()} == want


def test_forecast_beats_last_value_on_held_out_days(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    errors = forecast.holdout_error(spark, d).collect()
    assert errors
    assert sum(r["mae"] for r in errors) < sum(r["naive_mae"] for r in errors)
