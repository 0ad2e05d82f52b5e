"""Near-duplicate vectors through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.components import connected_components, spanning_links
from salestream.llm.sampling import smallest_hashes
from salestream.llm.staging import staged

CODES = 16
REACH = 3.5
SAMPLE = 5000
BLOCK = 1 << 14


def unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1), 0)


def codebook(x: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of half vectors; fewer if there are fewer different ones."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(5).permutation(len(x))[:codes]]
    for _ in range(rounds):
        nearest = squared(x, centres).argmin(1)
        centres = np.stack([x[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))])
    return centres


def visited_cells(x: np.ndarray, books: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells it visits.

    A neighbour lies in another cell only if the way to it crosses the planes between the two
    cells' centres. Cells are taken in order of that distance, both halves together, up to
    ``reach``; the own cell is at distance 0.
    """
    half, ways, own = x.shape[1] // 2, [], []
    for part, centres in zip((x[:, :half], x[:, half:]), books):
        far = squared(part, centres)
        first = far.argmin(1)
        between = np.sqrt(squared(centres, centres))[first]
        between[between == 0] = np.inf
        ways.append(((far - far.min(1, keepdims=True)) / (2 * between)) ** 2)
        own.append(first)
    width = len(books[1])
    visits = (ways[0][:, :, None] + ways[1][:, None, :] <= reach ** 2).reshape(len(x), -1)
    return own[0] * width + own[1], visits


def near_in_cell(x: np.ndarray, home: np.ndarray, weight: np.ndarray, block: np.ndarray, min_cosine: float):
    """Links of each vector within a cell, and links enough to join them; pairs of two visitors belong elsewhere.

    So only the vectors at home are compared with all others. Most members of a cell are visitors.
    """
    links, near = np.zeros(len(x), np.int64), np.zeros(len(x), bool)
    apart = len(np.unique(block)) > 1
    residents, step = np.flatnonzero(home), max(1, (1 << 21) // len(x))
    for a in range(0, len(residents), step):
        rows = residents[a:a + step]
        hit = x[rows] @ x.T >= min_cosine
        hit[np.arange(len(rows)), rows] = False
        near |= hit.any(axis=0)
        near[rows] |= hit.any(axis=1)
        if apart:  # pairs within one block are counted where that block is alone
            hit &= block[rows][:, None] != block
        links[rows] += hit @ weight
        links += np.where(home, 0, weight[rows] @ hit)
    at = np.flatnonzero(near)
    y, lives = x[at], home[at]
    a, b = spanning_links(len(at), lambda i, rest: (y[rest] @ y[i] >= min_cosine) & (lives[i] | lives[rest]))
    return links, at[a], at[b]


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", column: str = "embedding", min_cosine: float = 0.95,
                 codes: int = CODES, reach: float = REACH, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id) for every row: vectors linked at ``min_cosine`` or more, and their groups.

    Equal vectors are one node with a weight. Each half of the vectors gets a codebook, trained on
    ``sample`` vectors, and the two make a grid of cells over all vectors. A vector is compared
    exactly with those of its own cell and of the nearest other cells. ``reach`` is their largest
    distance, in standard deviations of a neighbour at ``min_cosine`` in a random direction; the
    larger, the more links are found. Of two cells only the one with the
    larger number is visited, so each pair meets once. Cells beyond ``block`` members are dealt into
    blocks, each pair of them a task.

    Vectors that are null, zero, or hold null or non-finite numbers link with nothing, and vectors
    of different lengths not with each other. Rows without vec_id count as links but name no component.
    """
    def packed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for x in batch.column(1).to_pylist():
                x = np.array([] if x is None else x, np.float64)
                out.append(x.astype("<f8").tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(column).cast("array<double>"))
    rows = staged(rows.mapInArrow(packed, "vec_id bigint, vector binary"), "vectors")
    nodes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    examples = smallest_hashes(nodes.select("vector"), "vector", sample).collect()
    by_size: dict[int, list[bytes]] = {}
    for r in examples:
        by_size.setdefault(len(r.vector), []).append(bytes(r.vector))
    books = {size: [codebook(h, codes) for h in np.split(unit(own), [size // 16], axis=1)] for size, own in by_size.items()}

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            own = batch.column(0).to_pylist()
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            for size in np.unique(sizes).tolist():
                for at in np.array_split(np.flatnonzero(sizes == size), len(own) // 1000 + 1):
                    if not len(at):
                        continue
                    x = unit([own[i] for i in at])
                    if size in books:
                        bound = reach * np.sqrt((2 - 2 * min_cosine) / x.shape[1])
                        home, visits = visited_cells(x, books[size], bound)
                    else:  # a length the sample has not met makes one cell
                        home, visits = np.zeros(len(at), np.int64), np.ones((len(at), 1), bool)
                    visits &= np.arange(visits.shape[1]) >= home[:, None]
                    visits[np.arange(len(at)), home] = True
                    row, cell = np.nonzero(visits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), size)), pa.array(cell), pa.array(home[row] == cell),
                         *(batch.column(k).take(pa.array(at[row])) for k in range(3))],
                        names=["size", "cell", "home", "vector", "n", "node"])

    members = nodes.select("vector", "n", "node").mapInArrow(
        place, "size bigint, cell bigint, home boolean, vector binary, n bigint, node bigint")
    members = staged(members, "vector-cells")
    counts = members.groupBy("size", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = members.join(counts, ["size", "cell"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks")

    def join(cell: pa.Table) -> pa.Table:
        node = cell.column("node").to_numpy()
        links, a, b = near_in_cell(unit(cell.column("vector").to_pylist()), np.array(cell.column("home").to_pylist(), bool),
                                   cell.column("n").to_numpy(), cell.column("own").to_numpy(), min_cosine)
        some = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([node[some], node[a]]), "links": np.concatenate([links[some], 0 * a]),
                         "b": pa.array([None] * len(some) + node[b].tolist(), pa.int64())})

    found = staged(dealt.groupBy("size", "cell", "low", "high").applyInArrow(join, "a bigint, links bigint, b bigint"),
                   "vector-links")
    labels = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    sums = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = nodes.join(sums, "node", "left").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    each = placed.join(firsts, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.join(each, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
