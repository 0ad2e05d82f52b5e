"""Reports per batch, day and product against totals in plain Python."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from helpers import model_clean
from model import hash_position, sequential_bloom
from salestream.plans import batches, rankings, reports
from salestream.settings import bloom_shape


@pytest.fixture(scope="module")
def sales(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, [(place, batch, row) for place, (batch, reason, row) in model_clean(folder).items() if reason is None]


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def units_by(sales, key):
    out = defaultdict(lambda: [0, 0])
    for _, batch, r in sales:
        out[key(batch, r)][0] += 1
        out[key(batch, r)][1] += r["Quantity_int"]
    return out


def test_daily_reports(spark, sales):
    folder, clean = sales
    named = [s for s in clean if s[2]["Product_Name"]]
    want = units_by(named, lambda _, r: (r["Order_Date"], r["Product_Name"]))
    assert rows(reports.product_daily_units(spark, folder)) == Counter((*k, *v) for k, v in want.items())
    revenue = defaultdict(Decimal)
    for _, _, r in clean:
        if math.isfinite(r["Total_Sales_INR_double"]):
            revenue[r["Order_Date"], r["Product_Category"]] += Decimal(repr(r["Total_Sales_INR_double"])).quantize(
                Decimal("0.01"), ROUND_HALF_UP)
    want = units_by(clean, lambda _, r: (r["Order_Date"], r["Product_Category"]))
    assert rows(reports.daily_sales_by_category(spark, folder)) == Counter((*k, *v, revenue[k]) for k, v in want.items())
    want = units_by(clean, lambda _, r: (r["Product_Category"], r["Delivery_Status"]))
    whole = Counter(r["Product_Category"] for _, _, r in clean)
    got = {(r.category, r.status): (r.row_count, r.units, round(r.row_share, 9))
           for r in reports.delivery_status_summary(spark, folder).collect()}
    assert got == {k: (n, u, round(n / whole[k[0]], 9)) for k, (n, u) in want.items()}


def test_mismatched_totals(spark, sales):
    folder, clean = sales
    want = {place for place, _, r in clean
            if abs(r["Total_Sales_INR_double"] - r["Quantity_int"] * r["Unit_Price_INR_double"]) > 1
            and math.isfinite(r["Total_Sales_INR_double"]) and math.isfinite(r["Unit_Price_INR_double"])}
    got = reports.total_mismatch_audit(spark, folder).collect()
    assert {(r.partition, r.offset) for r in got} == want and len(got) == len(want) > 0
    assert all(r.difference == r.actual - r.expected for r in got)


def test_sketched_rankings(spark, sales):
    folder, clean = sales
    units, late = Counter(), set()
    for _, batch, r in clean:
        if r["Product_Name"]:
            units[r["Product_Name"]] += r["Quantity_int"]
            late |= {r["Product_Name"]} if batch >= 90 else set()
    cells = Counter()
    for name, n in units.items():
        cells.update({(i, hash_position(name, i, 1000)): n for i in range(10)})
    estimate = {name: min(cells[i, hash_position(name, i, 1000)] for i in range(10)) for name in units}
    most = sorted(units, key=lambda x: (-units[x], x))[:100]
    assert rows(rankings.count_min_error_audit(spark, folder)) == Counter(
        (x, units[x], estimate[x], estimate[x] - units[x]) for x in most)
    assert rows(rankings.heavy_hitters_approx(spark, folder)) == Counter(
        (x, n) for x, n in estimate.items() if n >= sum(units.values()) * 0.01)
    ranked = sorted(late, key=lambda x: (-estimate[x], x))[:10]
    assert rows(rankings.top_products_since_reset(spark, folder)) == Counter(
        (i + 1, x, estimate[x]) for i, x in enumerate(ranked))


def test_new_products(spark, sales):
    folder, clean = sales
    names = defaultdict(set)
    for _, batch, r in clean:
        names[batch] |= {r["Product_Name"]} - {None, ""}
    bits, hashes = bloom_shape()
    days = [(b, sorted(n)) for b, n in names.items()]
    told = Counter(b for b, _ in sequential_bloom(days, bits, hashes))
    first = {}
    for batch in sorted(names):
        for name in names[batch]:
            first.setdefault(name, batch)
    true = Counter(first.values())
    assert rows(batches.new_product_count(spark, folder)) == Counter((b, told[b]) for b in names)
    assert rows(batches.new_product_detection_audit(spark, folder)) == Counter(
        (b, true[b], told[b], true[b] - told[b]) for b in names)
    old = [x for x in pq.read_table(f"{folder}/legacy_new_products.parquet")["product_name"].to_pylist() if x]
    assert rows(batches.new_products_after_history(spark, folder)) == Counter(sequential_bloom(days, bits, hashes, old))
    words = defaultdict(int)
    for name in first:
        for i in range(hashes):
            at = hash_position(name, i, bits)
            words[at // 64] |= 1 << at % 64
    assert {r.word_idx: r.bits % (1 << 64) for r in batches.bloom_build(spark, folder).collect()} == words
    got = {r.product_name: r.might_contain for r in batches.bloom_probe(spark, folder).collect() if r.product_name}
    assert got == {x: all(words[hash_position(x, i, bits) // 64] >> hash_position(x, i, bits) % 64 & 1 for i in range(hashes))
                   for x in old}
    stats = {r.batch_id: (r.clean_rows, r.new_products) for r in batches.exact_batch_stats(spark, folder).collect()}
    assert stats == {b: (n, true[b]) for b, n in Counter(batch for _, batch, _ in clean).items()}


def test_distinct_customers(spark, sales):
    folder, clean = sales
    people = defaultdict(set)
    for _, batch, r in clean:
        people[batch] |= {r["Customer_ID"]} - {None}
    got = {r.batch_id: r.customers_approx for r in batches.distinct_customers_approx(spark, folder).collect()}
    assert got.keys() == people.keys() and all(abs(got[b] - len(p)) <= 1 + 0.2 * len(p) for b, p in people.items())
