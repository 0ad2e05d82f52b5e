import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestream.llm import language_model as lm
from salestream.llm import quality, quality_net


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = quality.fit_quality(docs.where(~held_out))
    scored = quality.score_quality(docs.where(held_out), net, ["label"]).collect()
    assert np.mean([(r.score >= quality.KEEP_FROM) == r.label for r in scored]) > 0.95


def test_every_byte_of_a_long_text_counts():
    """Junk made up for the test stands across the edge between two chunks, or at the very end."""
    clean, junk = b"some plain words of a text. ", b"w### w### w###"
    texts = [clean * 3 + (junk * 3 if i % 2 else b"") for i in range(200)]
    net = quality_net.train(texts, np.arange(200) % 2 == 0, epochs=8)
    long = clean * (3 * quality_net.CHUNK // len(clean))
    edge = quality_net.CHUNK - 6
    found = quality_net.score(net, [long, long + junk, long[:edge] + junk + long[edge:], b""])
    assert found[0] > 0.5 > max(found[1:3]) and 0 <= found[3] <= 1


def test_repeats_have_symbols_of_their_own():
    data = np.frombuffer(b"nothing repeats in this. " + b"same " * 10, np.uint8)
    assert (quality_net.byte_symbols(data)[:40] < 256).all() and (quality_net.byte_symbols(data)[-10:] >= 256).all()


def test_odd_rows_get_scores(odd_docs):
    net = quality.fit_quality(odd_docs.select("text", F.lit(1).alias("label")))
    got = quality.score_quality(odd_docs, net, odd_docs.columns)
    assert got.count() == odd_docs.count() and got.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality.score_quality(odd_docs.limit(0), quality.fit_quality(odd_docs.limit(0).withColumn("label", F.lit(1))),
                                 ["doc_id"]).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = lm.fit_languages(docs.where(~held_out))
    found = lm.predict_language(docs.where(held_out), model, ["lang"])
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


def test_context_counts_stay_inside_texts(spark):
    docs = spark.createDataFrame([("ab", "x"), ("b", "x"), (None, "x"), ("ab", None), ("", "y")], "text string, lang string")
    got = {(r.lang, r.gram): r.n for r in lm.count_grams(docs).collect()}
    assert got == {("x", 97): 1, ("x", 97 * 256 + 98): 1, ("x", 98): 1}


def plain_bits(trees, language, text):
    """The code length of a text by the definition, byte by byte."""
    total, padded = 0.0, bytes(lm.ORDER) + text
    for at in range(lm.ORDER, len(padded)):
        for k in range(lm.ORDER, -1, -1):
            after = trees.get((language, k, padded[at - k:at]))
            if after and padded[at] in after:
                total -= math.log2(after[padded[at]] / (sum(after.values()) + len(after)))
                break
            if after:
                total -= math.log2(len(after) / (sum(after.values()) + len(after)))
        else:
            total += 8
    return total


@pytest.mark.parametrize("max_entries", [lm.MAX_ENTRIES, 3000])
def test_code_lengths_equal_those_of_plain_trees(small_docs, max_entries):
    """With few entries only the contexts met most often are there."""
    labelled = small_docs.where("lang IS NOT NULL AND doc_id % 2 = 0 AND length(text) < 3000")
    model = lm.fit_languages(labelled, max_entries=max_entries)
    trees = {}
    for r in lm.context_trees(lm.count_grams(labelled), max_entries).collect():
        trees.setdefault((r.lang, r.level, r.context.to_bytes(lm.ORDER, "big")[lm.ORDER - r.level:]), {})[r.gram & 255] = r.n
    assert max_entries < 10_000 or len(trees) > 10_000
    texts = ["Ein kurzer Satz.", "the and of THE", "東京 ñ 🙂", "", "\x00\x01"]
    for text, bits in zip(texts, lm.measure(model, [t.encode() for t in texts])):
        for name, got in zip(model.names, bits):
            assert math.isclose(got, plain_bits(trees, name, text.encode()), rel_tol=1e-4, abs_tol=1e-3)


def test_close_languages_in_one_script(spark):
    """Two languages made up for the test from the same four Devanagari letters, which follow each other in other pairs."""
    rng, letters = np.random.default_rng(1), "कखगघ"
    after = [[0.7, 0.1, 0.1, 0.1], [0.1, 0.7, 0.1, 0.1], [0.1, 0.1, 0.7, 0.1], [0.1, 0.1, 0.1, 0.7]]

    def text(turn):
        at, out = 0, []
        for _ in range(60):
            at = int(rng.choice(4, p=np.roll(after[at], turn)))
            out.append(letters[at])
        return "".join(out)

    rows = [(i, text(1 + i % 2), "ab"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = lm.predict_language(docs.where("doc_id >= 400"), lm.fit_languages(docs.where("doc_id < 400")), ["lang"])
    assert found.where("lang = lang_pred").count() > 0.95 * 400


def test_odd_rows_get_languages(odd_docs):
    got = lm.predict_language(odd_docs, lm.fit_languages(odd_docs), odd_docs.columns).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2} and all(0 <= r.score <= 1 for r in got)
    nothing = lm.predict_language(odd_docs, lm.fit_languages(odd_docs.limit(0)), ["doc_id"])
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
