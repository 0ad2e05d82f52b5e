"""Text probabilities by a hidden Markov language model trained on the whole corpus.

Words are grouped in classes: every word found often enough is one, so that the model grows with
the corpus, and rare words share SHARED classes by their last letters. The hidden states emit classes, and a class emits its
words at their smoothed share in the training texts, so every possible word has a probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.flat_text import in_pieces, map_texts, utf8_list
from salestream.llm.markov_chain import Chain, expected_counts, improved, log_likelihoods, random_chain
from salestream.llm.sampling import smallest_hashes
from salestream.llm.staging import staged

STATES, SHARED = 8, 1000
OWN_FROM = 50
KNOWN_WORDS = 200_000
FLUSH = 500_000
SEGMENT = 2048
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shared_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % SHARED


def count_words(texts: DataFrame) -> DataFrame:
    """(word, shared, n): how often each word stands in the column text, and its class by last letters."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array([shared_class(w) for w in counts], pa.int32()),
             pa.array(list(counts.values()), pa.int64())], names=["word", "shared", "n"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in parts:
            for text in utf8_list(part.column(0)):
                counts.update(text.translate(LOWER).split())
                if len(counts) > FLUSH:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    partial = texts.select("text").mapInArrow(batches, "word binary, shared int, n bigint")
    return partial.groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> list:
    """The most frequent words, at most ``limit``; equally frequent ones are all in or all out."""
    size = F.floor(F.log2("n") * 8)
    room, least = limit, None
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r.size
    return [] if least is None else counts.where(size >= least).orderBy(F.desc("n"), "word").collect()


def score_texts(docs: DataFrame, held_out: str, keep: list[str], text: str = "text", states: int = STATES,
                rounds: int = 2, sample: int = 1500, known_words: int = KNOWN_WORDS, own_from: int = OWN_FROM) -> DataFrame:
    """Columns ``keep``, held_out, n_tokens, n_known, train_tokens, base_score and score for every row.

    Tokens are the lower-cased words and one end of text. Counts and training take all rows where
    ``held_out`` is false; null texts are empty. base_score takes each token at its smoothed share of
    all; score is the model's exact log10 probability of the text. Training begins on ``sample`` segments
    at the driver and goes on with ``rounds`` rounds of Baum-Welch over the corpus, whose expected
    counts are summed over the partitions; texts are cut every SEGMENT tokens for that.

    The ``known_words`` most frequent words are sent to every task; the counts of the others are joined. Of these,
    all found ``own_from`` times have probabilities of their own in every state.
    """
    spark = docs.sparkSession
    texts = docs.select(*keep, F.col(held_out).alias("held_out"), F.col(text).alias("text"))
    train = texts.where("NOT held_out")
    counts = staged(count_words(train), "word-counts")
    ends = train.count()
    by_class = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    total, kinds = sum(r.n for r in by_class) + ends, sum(r.kinds for r in by_class) + (ends > 0)
    frequent = frequent_words(counts, known_words)
    own_words = sum(r.n >= own_from for r in frequent)
    end = SHARED + own_words
    mass, variety = np.zeros(end + 1), np.zeros(end + 1)
    for r in by_class:
        mass[r.shared], variety[r.shared] = r.n, r.kinds
    mass[end], variety[end] = ends, ends > 0
    words = {bytes(r.word): i for i, r in enumerate(frequent)}
    classes = np.array([SHARED + i if i < own_words else r.shared for i, r in enumerate(frequent)], np.int32)
    for i, r in enumerate(frequent[:own_words]):
        mass[r.shared] -= r.n
        variety[r.shared] -= 1
        mass[SHARED + i], variety[SHARED + i] = r.n, 1
    weights = np.log10(np.array([r.n for r in frequent], np.float64) + 0.5)
    in_class = np.log10(mass + 0.5 * (variety + 1))
    lexicon = spark.sparkContext.broadcast((words, classes, weights))  # at most known_words

    def encode(own: list[bytes]) -> list[pa.Array]:
        words, classes, weights = lexicon.value
        out = []
        for x in own:
            tokens = x.translate(LOWER).split()
            ids = np.fromiter((words.get(w, -1) for w in tokens), np.int64, len(tokens))
            rare = [tokens[i] for i in np.flatnonzero(ids < 0).tolist()]
            symbols = np.full(len(tokens) + 1, end, "<u4")
            symbols[:-1][ids >= 0] = classes[ids[ids >= 0]]
            symbols[:-1][ids < 0] = [shared_class(w) for w in rare]
            known = weights[ids[ids >= 0]].sum() + np.log10(ends + 0.5)
            out.append((symbols.tobytes(), len(symbols), len(tokens) - len(rare) + (ends > 0), known,
                        in_class[symbols].sum(), [{"word": w, "times": n} for w, n in Counter(rare).items()]))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                 pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
        return [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)]

    numbered = texts.select(F.struct(*keep, "held_out").alias("kept"), "text", F.monotonically_increasing_id().alias("row"))
    coded = staged(map_texts(numbered.select("kept.*", "row", "text"), "text", [*keep, "held_out", "row"],
                             "symbols binary, n_tokens bigint, frequent bigint, known double, in_class double, "
                             "rare array<struct<word: binary, times: bigint>>", in_pieces(encode)), "coded-texts")
    chain = fit_chain(coded.where("NOT held_out").select("symbols"), mass, states, rounds, sample)

    trained = spark.sparkContext.broadcast(chain)

    def follow(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            own = [np.frombuffer(x, "<u4") for x in part.column("symbols").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(log_likelihoods(trained.value, own) / np.log(10))],
                                             names=["row", "path"])

    paths = coded.select("row", "symbols").mapInArrow(follow, "row bigint, path double")
    rare = coded.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more"),
                                   F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("weight"))
    joined = coded.drop("symbols", "rare").join(paths, "row").join(rare, "row", "left")
    seen = F.col("known") + F.coalesce("weight", F.lit(0.0))
    return joined.select(
        *keep, "held_out", "n_tokens", (F.col("frequent") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (seen - F.col("n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("path") + seen - F.col("in_class")).alias("score"))


def fit_chain(coded: DataFrame, mass: np.ndarray, states: int, rounds: int, sample: int) -> Chain:
    """Baum-Welch: first on a bounded sample at the driver, then over all sequences."""
    def cut(symbols: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(x[a:a + 4 * SEGMENT], "<u4") for x in symbols for a in range(0, len(x), 4 * SEGMENT)]

    chain = random_chain(mass, states)
    starts = F.sequence(F.lit(0), F.floor((F.octet_length("symbols") - 1) / (4 * SEGMENT)).cast("int"))
    segments = F.transform(starts, lambda i: F.substring("symbols", i * (4 * SEGMENT) + 1, F.lit(4 * SEGMENT)))
    first = smallest_hashes(coded.select(F.explode(segments).alias("symbols")), "symbols", sample).collect()
    for _ in range(15 if first else 0):
        chain = improved(expected_counts(chain, cut([bytes(r.symbols) for r in first])), states)
    for _ in range(rounds if first else 0):
        shared = coded.sparkSession.sparkContext.broadcast(chain)  # at most known_words words

        def count(parts: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + len(mass), states))
            for part in parts:
                total += expected_counts(shared.value, cut(part.column(0).to_pylist()))
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total.ravel()[seen], pa.float32())], names=["at", "n"])

        # Every task returns a number for each word and state, so there are only as many tasks as cores.
        tasks = coded.coalesce(coded.sparkSession.sparkContext.defaultParallelism)
        sums = tasks.mapInArrow(count, "at int, n float").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros((1 + states + len(mass)) * states)
        total[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
        chain = improved(total.reshape(-1, states), states)
    return chain
