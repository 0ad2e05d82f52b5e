"""Removal of long byte strings that already stood earlier in the corpus.

A byte goes if some string of LENGTH bytes over it also starts earlier. To find these strings
without sorting every suffix of the corpus, each window of LENGTH bytes is filed under an anchor,
a short substring that equal windows must share. Neighbouring windows with one anchor form a
segment. Equal segments are settled by their hashes alone: all but the earliest go. Only
where an anchor stands in different segments are the suffixes themselves sorted, by prefix
hashes of their next LENGTH bytes, and equal neighbours verified byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestream.llm.flat_text import joined, text_groups, utf8_list
from salestream.llm.staging import staged

LENGTH = 100
WORD = 20
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64, as far as a chunk reaches."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(CHUNK + 2 * LENGTH, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a chunk, from which that of any substring follows."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key in each run of ``width``, from running minima of blocks in both directions."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that share an anchor: (text, first window, number of windows, anchor's hash, content's hash).

    A window is LENGTH bytes; its anchor is the substring of WORD bytes with the smallest hash, the
    leftmost of equals. Equal windows have equal anchors at equal places, wherever they stand.
    """
    for low_text, high_text in text_groups(texts, CHUNK):
        data, starts, lengths = joined(texts[low_text:high_text], 1)
        open_window = np.zeros(len(data), bool)
        for a, n in zip(starts.tolist(), lengths.tolist()):
            open_window[a:a + max(0, n - LENGTH + 1)] = True
        for low in range(0, len(data) - LENGTH + 1, CHUNK):
            part = data[low:low + CHUNK + LENGTH - 1]
            own = open_window[low:low + len(part) - LENGTH + 1]
            if not own.any():
                continue
            hashes = PrefixHashes(part)
            words = hashes.all_of(WORD)
            words ^= words >> np.uint64(32)
            words *= MIX
            places = np.uint64((1 << 20) - 1)
            keys = (words & ~places) | np.arange(len(words), dtype=np.uint64)
            anchors = (window_minima(keys, LENGTH - WORD + 1) & places).astype(np.int64)
            anchors[~own] = -1
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            first, last = np.append(0, cuts), np.append(cuts, len(anchors))
            real = anchors[first] >= 0
            first, last = first[real], last[real]
            text = np.searchsorted(starts, first + low, "right") - 1
            yield (text + low_text, first + low - starts[text], last - first, words[anchors[first]],
                   hashes.of(first, last + LENGTH - 1))


def places(start: np.ndarray, count: np.ndarray, text_key: np.ndarray) -> np.ndarray:
    """Start, text key (16 bits) and number of windows (7 bits) in one number, in order of the start."""
    return start << 23 | text_key << 7 | count


def row_key(doc_id: str, text: str) -> list[Column]:
    """A row's place in the order of documents (null last), and a key that tells apart texts with one doc_id."""
    order = F.coalesce(F.col(doc_id).cast("bigint"), F.lit((1 << 63) - 1))
    return [order.alias("doc"), F.xxhash64(text).bitwiseAND(F.lit(65535).cast("bigint")).alias("text_key")]


def file_segments(texts: DataFrame) -> DataFrame:
    """(word, content, doc, place, settled) for every segment of every text.

    A segment that stands earlier in the same batch is settled at once. It needs no comparison
    with others and gets a word of its own, so that a passage found everywhere does not meet in one task.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = list(segments(utf8_list(batch.column("text"))))
            if not found:
                continue
            text, start, count, word, content = map(np.concatenate, zip(*found))
            doc, place = batch.column("doc").to_numpy()[text], places(start, count, batch.column("text_key").to_numpy()[text])
            order = np.lexsort((place, doc, content, word))
            text, doc, place, word, content = (x[order] for x in (text, doc, place, word, content))
            new = np.append(True, (np.diff(word) != 0) | (np.diff(content) != 0))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            settled = (doc != doc[first]) | (place != place[first])
            word = np.where(settled, (doc.view(np.uint64) ^ place.view(np.uint64) * MIX) * MIX, word)
            for low in range(0, len(word), 1 << 16):
                part = slice(low, low + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[part]) for x in (word.view(np.int64), content.view(np.int64), doc, place, settled)],
                    names=["word", "content", "doc", "place", "settled"])
    return texts.mapInArrow(batches, "word bigint, content bigint, doc bigint, place bigint, settled boolean")


def cut_segments(texts: DataFrame, single: bool = False) -> DataFrame:
    """The bytes of the segments that ``texts`` lists in its columns words and places; with ``single``, window by window."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            own = batch.column("places")
            row = np.repeat(np.arange(batch.num_rows), own.value_lengths().to_numpy())
            place, word = own.flatten().to_numpy(), batch.column("words").flatten().to_numpy()
            texts = batch.column("text").cast(pa.large_binary())
            data, begin = memoryview(texts.buffers()[2]), np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:]
            for low in range(0, len(row), 1000):
                at = np.arange(low, min(low + 1000, len(row)))
                where = place[at]
                if single:
                    at = np.repeat(at, where & 127)
                    where = places((place[at] >> 23) + np.arange(len(at)) - np.searchsorted(at, at), 1, place[at] >> 7 & 65535)
                first = begin[row[at]] + (where >> 23)
                last = first + (where & 127) + LENGTH - 1
                pieces = [data[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[at]), batch.column("doc").take(pa.array(row[at])), pa.array(where),
                     pa.array(pieces, pa.binary())], names=["word", "doc", "place", "piece"])
    return texts.mapInArrow(batches, "word bigint, doc bigint, place bigint, piece binary")


def later_windows(windows: DataFrame) -> DataFrame:
    """(doc, place) of every window whose bytes also stand earlier.

    The first place of each is found by aggregation, so that a window found everywhere costs no
    task more than others, and Spark may split it when the places are held against the first.
    """
    windows = staged(windows.select("doc", "place", "piece"), "windows")
    firsts = windows.groupBy("piece").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
    firsts = staged(firsts.where("n > 1").select("piece", "first"), "first-windows")
    return windows.join(firsts, "piece").where(F.struct("doc", "place") > F.col("first")).select("doc", "place")


def window_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH bytes from each position that has so many."""
    parts = [PrefixHashes(data[low:low + CHUNK + LENGTH - 1]).all_of(LENGTH)
             for low in range(0, len(data) - LENGTH + 1, CHUNK)]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def repeated_windows(doc: np.ndarray, place: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows that also stand in an earlier piece: (piece, new place)."""
    data, starts, lengths = joined(pieces, 1)
    hashes = window_hashes(data)
    inside = np.ones(len(hashes), bool)
    for gap in range(LENGTH):  # windows that begin so far before the end of a piece, or on it, leave it
        ends = starts + lengths - gap
        inside[ends[ends < len(inside)]] = False
    inside[0] = False
    suffix = np.flatnonzero(inside)
    suffix = suffix[np.argsort(hashes[suffix], kind="stable")]
    equal = np.diff(hashes[suffix]) == 0
    suffix = suffix[np.append(equal, False) | np.append(False, equal)]  # only those with a twin
    piece = np.searchsorted(starts, suffix, "right") - 1
    order = np.lexsort((place, doc))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.append(0, np.cumsum((np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0)))
    by_rank = np.lexsort((rank[piece], hashes[suffix]))
    suffix, piece = suffix[by_rank], piece[by_rank]
    new = np.append(True, np.diff(hashes[suffix]) != 0)[:len(suffix)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(suffix)), 0))
    later = np.flatnonzero(rank[piece] != rank[piece[first]])
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    same = [(windows[suffix[part]] == windows[suffix[first[part]]]).all(axis=1)
            for part in np.array_split(later, len(later) // 50_000 + 1)]
    found = np.sort(suffix[later[np.concatenate(same)]])
    begin = np.flatnonzero(np.append(True, np.diff(found) > 1)[:len(found)])
    count = np.diff(np.append(begin, len(found)))
    own = np.searchsorted(starts, found[begin], "right") - 1
    return own, places((place[own] >> 23) + found[begin] - starts[own], count, place[own] >> 7 & 65535)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket: int = 5000,
                   crowd: int = 50_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row; kept holds the bytes that stay, perhaps cut inside a character.

    Documents are ordered by doc_id, those without one last. Rows with equal doc_id and text are
    one document and get one result. Null counts as empty. Segments are sorted in tasks of about
    ``bucket``; those of an anchor with more than ``crowd`` are taken apart into windows instead.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *row_key(doc_id, text))
    filed = file_segments(texts.where(F.octet_length("text") >= LENGTH)).repartition("word")
    rank = F.rank().over(Window.partitionBy("word", "content").orderBy("doc", "place"))
    alike = Window.partitionBy("word")
    filed = filed.withColumn("repeat", F.col("settled") | (rank > 1))
    filed = filed.withColumn("several", F.min("content").over(alike) != F.max("content").over(alike))
    found = staged(filed.where("repeat OR several").select("word", "doc", "place", "repeat"), "segments")
    key = F.shiftrightunsigned("place", 7).bitwiseAND(F.lit(65535).cast("bigint")).alias("text_key")
    open_ones = found.where("NOT repeat")
    buckets = max(1, open_ones.count() // bucket)
    crowds = staged(open_ones.groupBy("word").count().where(F.col("count") > crowd).select("word"), "crowded-anchors")

    def bytes_of(segments: DataFrame, single: bool) -> DataFrame:
        own = segments.groupBy("doc", key).agg(F.collect_list(F.struct("word", "place")).alias("own"))
        own = own.select("doc", "text_key", F.col("own.word").alias("words"), F.col("own.place").alias("places"))
        return cut_segments(texts.drop("id").join(own, ["doc", "text_key"]), single)

    pieces = bytes_of(open_ones.join(crowds, "word", "left_anti"), single=False)
    crowded = later_windows(bytes_of(open_ones.join(crowds, "word", "left_semi"), single=True))

    def sort(own: pa.Table) -> pa.Table:
        doc = own.column("doc").to_numpy()
        piece, place = repeated_windows(doc, own.column("place").to_numpy(), own.column("piece").to_pylist())
        return pa.table({"doc": doc[piece], "place": place})

    later = pieces.groupBy(F.pmod("word", F.lit(buckets)).alias("bucket")).applyInArrow(sort, "doc bigint, place bigint")
    gone = found.where("repeat").select("doc", "place").unionByName(later).unionByName(crowded)
    gone = gone.groupBy("doc", key).agg(F.collect_list("place").alias("places"))
    joined_texts = texts.join(gone, ["doc", "text_key"], "left").select("id", "text", "places")

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = [keep_rest(x, np.array(p or [], np.int64)) for x, p in
                   zip(utf8_list(batch.column("text")), batch.column("places").to_pylist())]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                names=[doc_id, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return joined_texts.mapInArrow(cut, f"`{doc_id}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def keep_rest(text: bytes, gone: np.ndarray) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, runs removed, and what is left without the windows at ``gone``."""
    if not len(gone):
        return len(text), 0, 0, text
    start = gone >> 23
    depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + (gone & 127) + LENGTH - 1,
                                                                      minlength=len(text) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(text), int(removed.sum()), runs, np.frombuffer(text, np.uint8)[~removed].tobytes()
