import collections
import decimal
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import model_clean
from model import hash_position, sequential_bloom
from salestream.operators import bloom, count_min
from salestream.plans import batches, rankings
from salestream.settings import CMS_DEPTH, CMS_WIDTH, bloom_shape


@pytest.fixture(scope="module")
def small_model(data_root):
    d = os.path.join(data_root, "sf0.001")
    named = collections.defaultdict(int)
    per_batch = collections.defaultdict(lambda: collections.defaultdict(int))
    for (_, _), (b, reason, row) in model_clean(d).items():
        if reason is None and row["Product_Name"]:
            named[row["Product_Name"]] += row["Quantity_int"]
            per_batch[b][row["Product_Name"]] += row["Quantity_int"]
    return d, named, per_batch


def _cms_model(totals, depth=CMS_DEPTH, width=CMS_WIDTH):
    cells = collections.defaultdict(int)
    for name, w in totals.items():
        for i in range(depth):
            cells[(i, hash_position(name, i, width))] += w
    est = {n: min(cells[(i, hash_position(n, i, width))] for i in range(depth)) for n in totals}
    return cells, est


def test_count_min_matches_model(spark, small_model):
    d, named, _ = small_model
    cells, est = _cms_model(named)
    got = {(r["row_idx"], r["bucket"]): r["total"] for r in rankings.count_min_build(spark, d).collect()}
    assert got == dict(cells)
    n = sum(named.values())
    for i in range(CMS_DEPTH):
        assert sum(v for (r, _), v in got.items() if r == i) == n
    got_est = {r["product_name"]: r["est_units"] for r in rankings.count_min_estimate(spark, d).collect()}
    assert got_est == est
    assert all(got_est[p] >= named[p] for p in named)
    top = [(r["product_name"], r["est_units"]) for r in rankings.top_products_approx(spark, d).collect()]
    assert top == sorted(est.items(), key=lambda kv: (-kv[1], kv[0]))[:10]


def test_count_min_merge_equals_build(spark):
    rows = [(f"p{i % 37}", i % 5 + 1, i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "product_name string, qty_sum long, part int")
    whole = count_min.build(df)
    parts = [count_min.build(df.filter(F.col("part") == k)) for k in range(3)]
    merged = count_min.merge(*parts)
    assert sorted(whole.collect()) == sorted(merged.collect())


def test_sequential_bloom_equals_first_claims(spark):
    random.seed(7)
    names = [f"item-{random.randint(0, 5000)}" for _ in range(600)]
    batches_in = collections.defaultdict(list)
    for i, n in enumerate(names):
        batches_in[i % 9].append(n)
    bits, hashes = 512, 3  # overloaded on purpose so names mask each other
    expected = sequential_bloom(list(batches_in.items()), bits, hashes)
    firsts = {}
    for b in sorted(batches_in):
        for n in batches_in[b]:
            firsts.setdefault(n, b)
    df = spark.createDataFrame([(b, n) for n, b in firsts.items()], "batch_id long, product_name string")
    got = sorted((r["batch_id"], r["product_name"]) for r in bloom.first_claims(df, bits=bits, hashes=hashes).collect())
    assert got == sorted(expected)
    assert len(expected) < len(firsts)


def test_seeded_bloom_equals_model(spark):
    random.seed(11)
    seed = [f"old-{i}" for i in range(300)]
    names = [(i % 5, random.choice(seed) if i % 4 == 0 else f"new-{random.randint(0, 900)}") for i in range(500)]
    bits, hashes = 4096, 4
    per = collections.defaultdict(list)
    for b, n in names:
        per[b].append(n)
    expected = sequential_bloom(list(per.items()), bits, hashes, seed=seed)
    known = bloom.build(spark.createDataFrame([(s,) for s in seed], "product_name string"), bits=bits, hashes=hashes)
    firsts = {}
    for b, n in sorted(names):
        firsts.setdefault(n, b)
    df = spark.createDataFrame([(b, n) for n, b in firsts.items()], "batch_id long, product_name string")
    got = bloom.first_claims(df, bits=bits, hashes=hashes, known=known).collect()
    assert sorted((r["batch_id"], r["product_name"]) for r in got) == sorted(expected)


def test_bloom_probe_no_false_negatives(spark):
    names = spark.createDataFrame([(f"n{i}",) for i in range(500)] + [(None,)], "product_name string")
    words = bloom.build(names)
    probes = spark.createDataFrame([(f"n{i}",) for i in range(0, 1000, 2)] + [(None,)], "product_name string")
    got = {r["product_name"]: r["might_contain"] for r in bloom.probe(probes, words).collect()}
    assert all(got[f"n{i}"] for i in range(0, 500, 2))
    assert got[None] is False
    false_pos = sum(got[f"n{i}"] for i in range(500, 1000, 2))
    assert false_pos <= 5
    assert bloom_shape() == (958528, 7)


def test_stream_new_products_match_sequential_model(spark, small_model):
    d, _, per_batch = small_model
    bits, hashes = bloom_shape()
    expected = sequential_bloom([(b, list(p)) for b, p in per_batch.items()], bits, hashes)
    got = sorted((r["batch_id"], r["product_name"]) for r in batches.stream_new_products(spark, d).collect())
    assert got == sorted(expected)


def _running(per_batch, value_of, k=10):
    out = {}
    seen = set()
    cum = collections.defaultdict(int)
    for b in sorted(per_batch):
        for p, u in per_batch[b].items():
            cum[p] += u
            seen.add(p)
        vals = value_of(cum, b)
        out[b] = sorted(((p, vals[p]) for p in seen), key=lambda kv: (-kv[1], kv[0]))[:k]
    return out


def test_exact_running_top_matches_brute_force(spark, small_model):
    d, _, per_batch = small_model
    expected = _running(per_batch, lambda cum, b: cum)
    got = collections.defaultdict(list)
    for r in rankings.exact_running_top_products(spark, d).orderBy("batch_id", "rank").collect():
        got[r["batch_id"]].append((r["product_name"], r["units"]))
    for b, top in expected.items():
        assert got[b] == top, b


def test_approx_running_top_matches_brute_force(spark, small_model):
    d, _, per_batch = small_model
    expected = _running(per_batch, lambda cum, b: _cms_model(cum)[1])
    got = collections.defaultdict(list)
    for r in rankings.stream_running_top_products(spark, d).orderBy("batch_id", "rank").collect():
        got[r["batch_id"]].append((r["product_name"], r["est_units"]))
    for b, top in expected.items():
        assert got[b] == top, b


def test_running_top_lists_the_products_once(spark):
    units = spark.createDataFrame([(b, p, n) for b in range(3) for n, p in enumerate("abcd", b + 1)] + [(1, "e", 90)],
                                  "batch_id long, product_name string, qty_sum long")
    carried = spark.createDataFrame([("z",), ("a",)], "product_name string")
    ranked = rankings.approx_running_top(units, units.select("batch_id").distinct(), k=2, prior_candidates=carried)
    got = {(r["batch_id"], r["rank"]): (r["product_name"], r["value"]) for r in ranked.collect()}
    assert got == {(0, 1): ("d", 4), (0, 2): ("c", 3), (1, 1): ("e", 90), (1, 2): ("d", 9), (2, 1): ("e", 90), (2, 2): ("d", 15)}
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("Union") == 1


def test_distinct_estimates_close(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r["batch_id"]: r["unique_products"] for r in batches.exact_unique_products_per_batch(spark, d).collect()}
    approx = {r["batch_id"]: r["unique_products_approx"] for r in batches.unique_products_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for b, n in exact.items():
        assert abs(approx[b] - n) <= 0.15 * n, b
    total = batches.distinct_products_total_approx(spark, d).first()[0]
    true_total = rankings.candidate_products(spark, d).count()
    assert abs(total - true_total) <= 0.15 * true_total


def test_revenue_sketch_matches_model(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    paise = collections.defaultdict(int)
    for (_, _), (b, reason, row) in model_clean(d).items():
        v = row["Total_Sales_INR_double"] if reason is None else None
        if reason is None and row["Product_Name"] and v is not None and math.isfinite(v):
            paise[row["Product_Name"]] += int(decimal.Decimal(repr(v * 100)).quantize(0, decimal.ROUND_HALF_UP))
    _, est = _cms_model(paise)
    want = sorted(est.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["product_name"], r["est_revenue"]) for r in rankings.top_products_by_revenue_approx(spark, d).collect()]
    assert got == [(p, decimal.Decimal(v) / 100) for p, v in want]
    assert all(est[p] >= paise[p] for p in paise)
