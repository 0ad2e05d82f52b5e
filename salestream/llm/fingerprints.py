"""SimHash near-duplicates: fingerprints, links within a bit distance, and their groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.components import connected_components, spanning_links
from salestream.llm.flat_text import map_texts
from salestream.llm.staging import staged

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PART = 1 << 16
BLOCK = 1 << 15


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    starts, ends = starts[:len(starts) - size + 1], ends[size - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for low in range(0, len(starts), PART):
        pairs = zip(starts[low:low + PART].tolist(), ends[low:low + PART].tolist())
        hashes = np.array([digest(line[a:b], seed) for a, b in pairs], "<u8")
        ones += bit_totals(hashes)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set; up to 255 at a time fit a byte each."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    whole = len(bits) // 255 * 255
    total = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        total += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return total


def with_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 4) -> DataFrame:
    """Columns ``keep`` and ``fingerprint``, a signed long with the 64 bits; no words give 0."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([simhash(x, shingle) for x in texts], np.uint64).view(np.int64))]
    return map_texts(docs, text, keep, "fingerprint bigint", work)


def bands(max_distance: int) -> list[list[tuple[int, int]]]:
    """max_distance + 1 bands of the 64 bits, each a list of (first bit, width) segments of two bits or one."""
    edges = np.linspace(0, 64, max_distance + 2).round().astype(int).tolist()
    return [[(low, min(2, b - low)) for low in range(a, b, 2)] for a, b in zip(edges, edges[1:])]


def grid_cells(max_distance: int) -> Column:
    """The cell of a fingerprint in each band: the numbers of set bits in the band's segments."""
    cells = []
    for number, segments in enumerate(bands(max_distance)):
        cell = F.lit(number)
        for low, width in segments:
            bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            cell = cell * 3 + F.bit_count(bits)
        cells.append(F.struct(F.lit(number).alias("band"), cell.cast("long").alias("cell")))
    return F.array(*cells)


def near_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (each print, one found earlier) that join all prints of at most ``max_distance`` differing bits.

    In order of their bit counts, a print can only be near those whose count differs by no more
    than the distance. Prints near another one are then joined breadth first, each linked once.
    """
    counts = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order]
    low = np.searchsorted(counts, counts - max_distance)
    high = np.searchsorted(counts, counts + max_distance, "right")
    step = max(1, (1 << 21) // max(1, len(prints)))
    near = np.zeros(len(prints), bool)
    for a in range(0, len(prints), step):
        b = min(a + step, len(prints))
        apart = np.bitwise_count(prints[a:b, None] ^ prints[None, low[a]:high[b - 1]])
        near[a:b] = (apart <= max_distance).sum(axis=1) > 1
    prints = prints[near]
    a, b = spanning_links(len(prints), lambda i, rest: np.bitwise_count(prints[rest] ^ prints[i]) <= max_distance)
    return prints[a], prints[b]


def link_fingerprints(prints: DataFrame, max_distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    A fingerprint is embedded as the number of set bits in each of its small segments. The
    Manhattan distance of two such vectors is never above the bit distance, so of
    max_distance + 1 bands of segments one must agree wholly: fingerprints meet in the cells of a
    grid over each band, are held against each other by their bit counts, and verified bit by
    bit. A cell with more than ``block`` members is dealt into blocks, and every pair of blocks
    into a task of its own; no pair is left out and none is written but one link for each print.
    """
    members = prints.select("fingerprint", F.explode(grid_cells(max_distance)).alias("at")).select("fingerprint", "at.*")
    sizes = members.groupBy("band", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    sizes = sizes.where("blocks > 1")  # at most one row for each cell of the fixed grid
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = members.join(sizes, ["band", "cell"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    dealt = dealt.select("band", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "fingerprint")

    def join(cell: pa.Table) -> pa.Table:
        a, b = near_links(cell.column("fingerprint").to_numpy().view(np.uint64), max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("band", "cell", "low", "high").applyInArrow(join, "a bigint, b bigint")


def group_near_copies(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                      max_distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Columns ``keep`` of each row, fingerprint, component and component_id, the smallest doc_id reachable by links.

    Equal fingerprints are one node from the start, so any number of exact copies costs no more
    than one. Rows without words have fingerprint 0 and are linked like others. Rows without
    doc_id take part but name no component; one that only they belong to has component_id null.
    ``component`` numbers the components without regard to ids.
    """
    prints = with_fingerprints(docs.withColumn("row_id", F.col(doc_id)), [*keep, "row_id"], text, shingle)
    rows = staged(prints, "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("row_id").alias("first_id"))
    labels = connected_components(link_fingerprints(nodes, max_distance, block))
    placed = nodes.join(labels, nodes.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(placed.join(firsts, "component").drop("first_id"), "fingerprint").select(
        *keep, "fingerprint", "component", "component_id")


def hexadecimal(fingerprint: str = "fingerprint") -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """All columns of ``docs`` and one row of each group of near copies: that with the smallest doc_id.

    A row without doc_id stays only if its whole group has none; of equal rows one stays.
    """
    key = [F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id_key"), F.xxhash64(text).alias("text_key")]
    groups = group_near_copies(docs.select(doc_id, text, *key), [doc_id, "id_key", "text_key"], doc_id, text, shingle,
                               max_distance)
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), "id_key", "text_key")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.id_key", "first.text_key")
    keyed = docs.select(F.struct("*").alias("row"), *key)
    kept = keyed.join(first, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"])
    return kept.select("row.*")
