import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from salestream.llm import queries
from salestream.llm.quality_rules import RULES, STEPS, at_most, certified_cutoff, judge_documents


def plain_counts(text):
    """The counts of a text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def check_rows(found, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_counts_equal_those_of_a_plain_loop(spark, small_dir, small_docs):
    check_rows(queries.rule_verdicts(spark, small_dir), small_docs)


def test_odd_rows_have_counts_and_a_verdict(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1), (5, None), (99, 0)], "doc_id bigint, label int")
    known = odd_docs.where("doc_id IS NOT NULL")
    check_rows(judge_documents(known, labels), known)
    assert judge_documents(odd_docs, labels).count() == odd_docs.count()
    assert judge_documents(odd_docs.limit(0), labels.limit(0)).count() == 0


def test_binomial_probabilities_are_exact():
    for k, n, p in ((0, 40, 0.1), (3, 50, 0.02), (49, 50, 0.9), (5, 5, 0.3)):
        want = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(at_most(k, n, p), want, rel_tol=1e-9)


def test_cutoffs_seldom_reject_more_than_promised():
    """Levels drawn at random, so that the true share above each cutoff is known."""
    rng, broken = np.random.default_rng(5), 0
    for _ in range(400):
        good = np.bincount(rng.integers(0, STEPS + 1, 800), minlength=STEPS + 1)
        bad = np.bincount(rng.integers(50, STEPS + 1, 200), minlength=STEPS + 1)
        broken += (STEPS - certified_cutoff(good, bad, 0.05, 0.1)) / (STEPS + 1) > 0.05
    assert broken <= 0.1 * 400


def test_junk_goes_and_strata_without_proof_keep_all(spark):
    """Documents made up for the test: every tenth is full of symbols, in a large stratum and a small one."""
    size = F.when(F.col("id") < 4000, "large").otherwise("small")
    word = F.when(F.col("id") % 10 == 0, F.lit("word*** ")).otherwise(F.lit("word "))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(i.cast("string"), word)), "")
    docs = spark.range(4050).select(F.col("id").alias("doc_id"), text.alias("text"), size.alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("label"))
    got = judge_documents(docs, labels)
    assert got.where("lang = 'large' AND kept = (doc_id % 10 = 0)").count() == 0
    assert got.where("lang = 'small' AND NOT kept").count() == 0
    assert {tuple(r.failed_rules) for r in got.where("NOT kept").collect()} == {(next(iter(RULES)),)}
