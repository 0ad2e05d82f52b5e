"""Reorder points, complaint words, recommendations and the conformed sales table against plain Python."""

import datetime as dt
import json
import math
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from helpers import write_messages
from salestream.plans import conformed, customers, exports, inputs, recommendations, reviews, stock, topic
from salestream.settings import CLEAN_FIELDS


def key(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sales(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    day = "date_format(timestamp, 'yyyy-MM-dd') day"
    return folder, topic.first_deliveries(spark, folder).selectExpr("*", day).drop("timestamp").collect()


def test_reorder_points(spark, sales):
    folder, rows = sales
    daily = defaultdict(Counter)
    for r in rows:
        if r.Product_Name and key(r.Product_Name):
            daily[key(r.Product_Name)][dt.date.fromisoformat(r.day)] += r.Quantity_int
    last = max(max(own) for own in daily.values())
    got = {r.product_key: r for r in stock.stock_reorder_job(spark, folder).collect()}
    assert got.keys() == daily.keys()
    for name, own in daily.items():
        units = [own[min(own) + dt.timedelta(i)] for i in range((last - min(own)).days + 1)]
        mean, sd = statistics.fmean(units), statistics.pstdev(units)
        r = got[name]
        assert (r.first_day, r.days, r.units) == (min(d for d in own if own[d]), len(units), sum(units))
        assert r.mean_units == pytest.approx(mean) and r.sd_units == pytest.approx(sd, abs=1e-9)
        assert r.reorder_point == pytest.approx(7 * mean + 1.645 * sd * math.sqrt(7))


def test_complaint_words(spark, sales):
    folder, rows = sales
    count, low, total, low_total = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        words = set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", r.Review_Text or "").lower()))
        if words and r.Review_Rating_int is not None and 1 <= r.Review_Rating_int <= 5:
            own = {(r.Product_Category, w) for w in words}
            count.update(own)
            total[r.Product_Category] += 1
            if r.Review_Rating_int <= 2:
                low.update(own)
                low_total[r.Product_Category] += 1
    got = reviews.review_complaint_words(spark, folder).collect()
    assert {(r.category, r.word): (r.low_reviews, r.reviews) for r in got} == {k: (n, count[k]) for k, n in low.items()}
    assert len(got) == len(low)
    assert all(r.lift == pytest.approx(r.low_reviews / r.reviews / (low_total[r.category] / total[r.category])) for r in got)


def best_products(bought, pairs, top):
    """Every partner of every bought product, the best first."""
    partners, want = defaultdict(dict), {}
    for a, b, strength in pairs:
        partners[a][b] = partners[b][a] = strength
    for customer, own in bought.items():
        found = {}
        for p in own:
            for other, strength in partners[p].items():
                if other not in own:
                    found[other] = min(found.get(other, (1, "")), (-strength, p))
        order = sorted((score, other, why) for other, (score, why) in found.items())[:top]
        want |= {(customer, i): (other, pytest.approx(-score), why) for i, (score, other, why) in enumerate(order, 1)}
    return want


def test_recommendations(spark, sales):
    folder, rows = sales
    bought = defaultdict(set)
    for r in topic.clean_sales(spark, folder).select("Customer_ID", "Product_Name").collect():
        if r.Customer_ID and r.Product_Name:
            bought[r.Customer_ID].add(r.Product_Name)
    pairs = [(r.product_a, r.product_b, r.orders_together ** 2 / (r.orders_a * r.orders_b))
             for r in customers.products_bought_together(spark, folder).collect() if r.orders_together >= 2]
    got = recommendations.product_recommendations_job(spark, folder).collect()
    assert {(r.customer_id, r["rank"]): (r.product_name, r.score, r.because_of) for r in got} == best_products(bought, pairs, 10)


def test_recommendations_parse_the_topic_once(spark, tables_dir, monkeypatch):
    """Made-up order lines, some sent twice, some without an order, a customer or a product."""
    lines = [(f"o{i}", c, p) for i, (c, own) in enumerate([("c1", "ab"), ("c2", "ab"), ("c3", "abc"), ("c4", "bc"), ("c5", "a"), ("", "ad"),
                                                           (None, "ad")]) for p in own]
    lines += [*lines[:3], ("", "c6", "a"), ("", "c6", "e"), ("o9", "c7", ""), ("o9", "c7", None), (None, "c8", "a")]
    rest = {"Date": "2025-01-01", "Quantity": "1", "Unit_Price_INR": "5", "Total_Sales_INR": "5"}
    write_messages(tables_dir, [*(json.dumps({"Order_ID": o, "Customer_ID": c, "Product_Name": p} | rest).encode() for o, c, p in lines), None])
    reads = []
    monkeypatch.setattr(inputs, "read_topic_table", lambda *a, read=inputs.read_topic_table: reads.append(a) or read(*a))
    got = recommendations.product_recommendations_job(spark, tables_dir).collect()
    assert len(reads) == 1
    bought = {"c1": set("ab"), "c2": set("ab"), "c3": set("abc"), "c4": set("bc"), "c5": {"a"}, "c6": set("ae")}
    assert {(r.customer_id, r["rank"]): (r.product_name, r.score, r.because_of) for r in got} == best_products(
        bought, [("a", "b", 9 / 24), ("a", "d", 4 / 12), ("b", "c", 4 / 8)], 10)


def test_recommendations_with_many_ties(spark):
    """Twelve products, all sold with each other equally often; customers own from one to eleven of them."""
    names = [f"p{i:02}" for i in range(12)]
    pairs = [(a, b, 2, 4, 4 + (i % 2)) for i, a in enumerate(names) for b in names if a < b]
    bought = {f"c{n}": set(names[n % 5:][:n]) for n in range(1, 12)}
    partners = recommendations.ranked_partners(spark.createDataFrame(
        pairs, "product_a string, product_b string, orders_together long, orders_a long, orders_b long"))
    owned = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "customer_id string, product_name string")
    got = recommendations.recommend(owned, partners, top=3).collect()
    assert {(r.customer_id, r["rank"]): (r.product_name, r.score, r.because_of) for r in got} == best_products(
        bought, [(a, b, n * n / (x * y)) for a, b, n, x, y in pairs], 3)


def test_customers_of_many_products_weigh_few_links(spark):
    """Two hundred products that all go with each other, each best with its neighbours; two customers own most of them."""
    names = [f"p{i:03}" for i in range(200)]
    pairs = [(a, b, 2, 4, 4 + j - i) for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    bought = {"even": set(names[::2]), "most": set(names) - set(names[5::10]), "few": {"p007"}}
    partners = recommendations.ranked_partners(spark.createDataFrame(
        pairs, "product_a string, product_b string, orders_together long, orders_a long, orders_b long"))
    owned = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "customer_id string, product_name string")
    assert recommendations.links_to_weigh(owned, partners).count() < 10 * owned.count()
    got = recommendations.recommend(owned, partners).collect()
    assert {(r.customer_id, r["rank"]): (r.product_name, r.score, r.because_of) for r in got} == best_products(
        bought, [(a, b, n * n / (x * y)) for a, b, n, x, y in pairs], 10)


def test_conformed_sales(spark, sales):
    folder, rows = sales

    def values(r):
        return tuple("NaN" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in CLEAN_FIELDS)

    want = {("topic", f"{r.partition}-{r.offset}"): values(r) for r in rows}
    sent = set(want.values())
    files = exports.csv_clean_sales(spark, folder).collect()
    want |= {("export", f"{r.file_name}#{r.record_no}"): values(r) for r in files if values(r) not in sent}
    for name in conformed.UNIFIED:
        at, groups = CLEAN_FIELDS.index(name), defaultdict(Counter)
        for row in want.values():
            if row[at] is not None:
                groups[key(row[at])][row[at]] += 1
        usual = {k: min(own, key=lambda v: (-own[v], v)) for k, own in groups.items() if k}
        want = {k: (*row[:at], None if row[at] is None else usual.get(key(row[at])), *row[at + 1:]) for k, row in want.items()}
    got = conformed.conformed_sales_job(spark, folder).collect()
    assert len(got) == len(want) and {(r.source, r.position): values(r) for r in got} == want
