"""Language identification by prediction by partial matching over bytes.

For every language a tree of byte contexts, from none to ORDER bytes, is counted over the whole
labelled corpus. A byte's probability is its share of what followed the longest known context; a
byte new to that context pays the escape probability and is looked up in the next shorter one. The
counts are frozen, and a text belongs to the language that encodes it in the fewest bits.

Five bytes of context hold the letter before also in scripts whose letters take three bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.flat_text import joined, map_texts, text_groups, utf8_list
from salestream.llm.staging import staged

ORDER = 5
MAX_ENTRIES = 1_000_000
FLUSH = 2_000_000
CHUNK = 1 << 16
UNKNOWN = "und"


class KeyTable:
    """Finds the places of many whole numbers in a list at once, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.slots = np.full(1 << max(4, int(4 * len(keys)).bit_length()), -1, np.int32)
        left, at, self.tries = np.arange(len(keys), dtype=np.int32), self._first(keys), 0
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            missed = self.slots[at] != left
            left, at, self.tries = left[missed], (at[missed] + 1) % len(self.slots), self.tries + 1

    def _first(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.slots).bit_length())).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, -1 if it is not there."""
        found, left, at = np.full(len(keys), -1, np.int32), np.arange(len(keys)), self._first(keys)
        for _ in range(self.tries):
            place = self.slots[at]
            same = (place >= 0) & (self.keys[place] == keys[left])
            found[left[same]] = place[same]
            more = (place >= 0) & ~same
            left, at = left[more], (at[more] + 1) % len(self.slots)
            if not len(left):
                break
        return found


@dataclass
class Level:
    """Contexts of one length; numbers hold their bytes, followed by the next byte in ``pairs``."""
    pairs: KeyTable
    bits: np.ndarray  # [pair, language]: code length of the next byte
    contexts: KeyTable
    escapes: np.ndarray  # [context, language]: bits to get to the next shorter context


@dataclass
class LanguageModel:
    names: list[str]
    levels: list[Level]  # by length of context, from none


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte a number of it and the ORDER bytes before, with zeros before a text; and each text's place."""
    data, starts, lengths = joined(texts, ORDER)
    wide = data.astype(np.int64)
    out = wide[ORDER:].copy()
    for i in range(1, ORDER + 1):
        out |= wide[ORDER - i:len(wide) - i] << (8 * i)
    return out, starts - ORDER, starts - ORDER + lengths


def count_grams(labelled: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(lang, gram, n) over all rows with a text and a language; a task adds up its own rows first."""
    picked = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows(name: str) -> pa.RecordBatch:
            seen, n = sums.pop(name)
            return pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(n)],
                                              names=["lang", "gram", "n"])

        for part in parts:
            names, texts = np.array(part.column(0).to_pylist(), object), utf8_list(part.column(1))
            for name in set(names):
                own = [texts[i] for i in np.flatnonzero(names == name)]
                for a, b in text_groups(own):
                    found, starts, ends = grams(own[a:b])
                    inside = np.zeros(len(found) + 1, np.int64)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    new, n = np.unique(found[np.cumsum(inside)[:-1] > 0], return_counts=True)
                    seen, before = sums.get(name, (new[:0], n[:0]))
                    every, where = np.unique(np.concatenate([seen, new]), return_inverse=True)
                    sums[name] = every, np.bincount(where, np.concatenate([before, n]), len(every)).astype(np.int64)
                    if len(every) > FLUSH:
                        yield rows(name)
        for name in list(sums):
            yield rows(name)

    counts = picked.mapInArrow(batches, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def context_trees(counts: DataFrame, max_entries: int) -> DataFrame:
    """(lang, level, gram, n, total, kinds): what followed each context, and how much and how many different in all.

    Trees keep the contexts met most often, of all languages at most ``max_entries`` rows but for the empty
    context; a rarer context is left out as a whole, and the next shorter one serves in its place. As a
    context is never met more often than its ending, endings stay.
    """
    def low_bytes(n: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))

    every = counts.select("lang", "n", F.posexplode(F.array(*(low_bytes(k + 1) for k in range(ORDER + 1)))).alias("level", "gram"))
    pairs = staged(every.groupBy("lang", "level", "gram").agg(F.sum("n").alias("n")), "context-pairs")
    context = F.shiftright("gram", 8).alias("context")
    contexts = staged(pairs.groupBy("lang", "level", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")), "contexts")
    size = F.floor(F.log2("total") * 8)
    room, least = max_entries, None
    for r in sorted(contexts.where("level > 0").groupBy(size.alias("size")).agg(F.sum("kinds").alias("kinds")).collect(), reverse=True):
        room -= r.kinds
        if room < 0:
            break
        least = r["size"]
    kept = contexts.where((F.col("level") == 0) | (size >= F.lit(least)))
    return pairs.withColumn("context", context).join(kept, ["lang", "level", "context"])


def build_level(names: list[str], length: int, rows: dict[str, np.ndarray], below: Level | None) -> Level:
    """Code lengths after contexts of one ``length``, given those after the next shorter ones."""
    pairs, contexts = KeyTable(np.unique(rows["gram"])), KeyTable(np.unique(rows["context"]))
    language, size = rows["lang"], (rows["total"] + rows["kinds"]).astype(np.float64)
    escapes = np.zeros((len(contexts.keys), len(names)), np.float32)
    escapes[contexts.find(rows["context"]), language] = -np.log2(rows["kinds"] / size)
    if below is None:
        bits = np.full((len(pairs.keys), len(names)), 8.0, np.float32)
    else:
        bits = below.bits[below.pairs.find(pairs.keys & ((1 << 8 * length) - 1))]
    bits = bits + escapes[contexts.find(pairs.keys >> 8)]
    bits[pairs.find(rows["gram"]), language] = -np.log2(rows["n"] / size)
    return Level(pairs, bits, contexts, escapes)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Count over all labelled rows; the driver gets the trees, whose size is bounded."""
    table = context_trees(staged(count_grams(labelled, text, language), "grams"), max_entries).toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    rows = {name: table[name].to_numpy() for name in ("level", "gram", "context", "n", "total", "kinds")}
    rows["lang"] = np.searchsorted(names, table["lang"].to_numpy()) if names else np.zeros(0, np.int64)
    levels: list[Level] = []
    for k in range(ORDER + 1):
        own = rows["level"] == k
        levels.append(build_level(names, k, {name: x[own] for name, x in rows.items()}, levels[-1] if levels else None))
    return LanguageModel(names, levels)


def byte_bits(model: LanguageModel, found: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each byte, given with the bytes before it."""
    out, left = np.zeros((len(found), len(model.names)), np.float32), np.arange(len(found))
    for k in range(ORDER, -1, -1):
        level, own = model.levels[k], found[left] & ((1 << 8 * (k + 1)) - 1)
        place = level.pairs.find(own)
        known = place >= 0
        out[left[known]] += level.bits[place[known]]
        left, own = left[~known], own[~known]
        context = level.contexts.find(own >> 8)
        known = context >= 0
        out[left[known]] += level.escapes[context[known]]
    out[left] += 8
    return out


def measure(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    out = np.zeros((len(texts), len(model.names)))
    for a, b in text_groups(texts):
        found, starts, ends = grams(texts[a:b])
        for low in range(0, len(found), CHUNK):
            bits = byte_bits(model, found[low:low + CHUNK])
            first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(bits), "left")
            for i in range(first, last):
                out[a + i] += bits[max(starts[i] - low, 0):ends[i] - low].sum(axis=0)
    return out


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, lang_pred and score, the share of the best language if all are equally likely before.

    A text that is null or has no letter gets ``und`` and 0; so does every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_ENTRIES contexts with a next byte

    def work(texts: list[bytes]) -> list[pa.Array]:
        own = shared.value
        if not own.names:
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))]
        bits = measure(own, texts)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return [pa.array([own.names[i] for i in best], pa.string()), pa.array(share)]

    lettered = docs.withColumn("has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    found = map_texts(lettered, text, [*keep, "has_letter"], "lang_pred string, score double", work)
    return found.select(*(c for c in found.columns if c not in ("lang_pred", "score", "has_letter")),
                        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))
