import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestream.llm import markov_chain as mc
from salestream.llm.hidden_markov import score_texts


def small_chain():
    rng = np.random.default_rng(2)
    start, moves, shows = rng.random(2), rng.random((2, 2)), rng.random((3, 2))
    return mc.Chain(start / start.sum(), moves / moves.sum(1, keepdims=True), shows / shows.sum(0))


def paths(chain, symbols):
    """Every path of states with its probability together with the symbols."""
    for path in itertools.product(range(2), repeat=len(symbols)):
        p = chain.start[path[0]] * chain.shows[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= chain.moves[a, b] * chain.shows[s, b]
        yield path, p


def test_likelihood_and_counts_match_all_paths():
    chain, sequences = small_chain(), [np.array(x) for x in ([0], [1, 2, 0, 1], [2, 2], [0, 1, 1, 2, 0])]
    got = mc.log_likelihoods(chain, sequences)
    want = np.zeros((1 + 2 + 3, 2))
    for i, symbols in enumerate(sequences):
        each = list(paths(chain, symbols))
        total = sum(p for _, p in each)
        assert math.isclose(got[i], math.log(total))
        for path, p in each:
            want[0, path[0]] += p / total
            for a, b in zip(path, path[1:]):
                want[1 + a, b] += p / total
            for s, a in zip(symbols, path):
                want[3 + s, a] += p / total
    assert np.allclose(mc.expected_counts(chain, sequences), want)


def test_rounds_raise_the_likelihood():
    rng = np.random.default_rng(4)
    sequences = [rng.integers(0, 3, 30) // (1 + i % 2) for i in range(40)]
    chain = mc.random_chain(np.ones(3), 2)
    before = mc.log_likelihoods(chain, sequences).sum()
    for _ in range(5):
        chain = mc.improved(mc.expected_counts(chain, sequences), 2)
        after = mc.log_likelihoods(chain, sequences).sum()
        assert after > before - 0.5
        before = after


def plain_base(docs):
    """(tokens, known tokens, base score) by doc_id."""
    tokens = {i: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split(), None] for i, t, _ in docs}
    counts = Counter(w for i, _, held in docs if not held for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    return n, {i: (len(own), sum(w in counts for w in own),
                   sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)) for i, own in tokens.items()}


@pytest.mark.parametrize("known_words", [200_000, 3000])
def test_base_scores_and_held_out_gain(spark, data_root, known_words):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    n, want = plain_base(docs.select("doc_id", "text", "held_out").collect())
    got = score_texts(docs, "held_out", ["doc_id"], known_words=known_words).collect()
    assert len(got) == len(want) and {r.train_tokens for r in got} == {n}
    for r in got:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2]
        assert math.isclose(r.base_score, want[r.doc_id][2], rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.92 * sum(r.base_score for r in held)


def test_long_texts_alone_are_learned_from(spark):
    """Texts made up for the test, of 3000 words each, that keep to one of two vocabularies for 50 words."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[at // 50 % 2]}{rng.integers(4)}" for at in range(3000)), i % 4 == 0) for i in range(12)]
    got = score_texts(spark.createDataFrame(rows, "doc_id int, text string, held_out boolean"), "held_out", ["doc_id"]).collect()
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("held_out", F.col("source").isNull())
    got = score_texts(docs, "held_out", ["doc_id"]).collect()
    assert len(got) == docs.count() and all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert {r.n_tokens for r in got if r.doc_id in (0, 1, 2)} == {1}
    untrained = score_texts(docs.withColumn("held_out", F.lit(True)), "held_out", ["doc_id"]).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in untrained)
    assert score_texts(docs.limit(0), "held_out", ["doc_id"]).count() == 0
