"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of one tree for each part of the dataset (such as a language), and the parts'
roots are the leaves of the tree above. Nodes are made of up to FANOUT children. Builders take
aligned runs of leaves and append their nodes to a log in the order in which they are complete, so
a node's place in the log follows from the sizes of the subtrees before it and no index is stored.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.staging import staged
from salestream.operators.ordering import global_index

FANOUT = 8
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """``leaves`` and ``parts`` are the leaves of the trees below and above; logs are listed from the leaves upwards.

    A builder adds ``levels`` levels at most, so it takes FANOUT ** levels leaves.
    """
    leaves: DataFrame
    logs: list[DataFrame]
    parts: DataFrame
    part_logs: list[DataFrame]
    levels: int


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 in hexadecimal over the fields, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def levels_over(n: int, most: int = LEVELS) -> int:
    """How many levels a builder adds in a tree of ``n`` leaves."""
    return next(level for level in range(most + 1) if FANOUT ** level >= n or level == most)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over the leaves in the order in which they are complete; the last one is the top."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        if level < levels:
            waiting[level].append(digest)
            if len(waiting[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where the log of a builder with ``leaves`` leaves holds the nodes of ``level``, from left to right.

    Before a node stand all nodes of its own and lower levels that end where it ends, and of the
    higher levels those that end before it begins.
    """
    size = FANOUT ** level
    first = np.arange(0, leaves, size)
    end = np.minimum(first + size, leaves)
    inner = sum(-(-end // FANOUT ** k) for k in range(level + 1))
    return inner + sum((first // FANOUT ** k for k in range(level + 1, levels + 1)), np.zeros_like(first)) - 1


def build_logs(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Logs (tree, builder, n, log, top) over ``leaves`` (tree, builder, place, n, digest), tier by tier.

    ``n`` is the number of leaves of the whole tree. Each tier's builders are the leaves of the
    next, until one builder is left in every tree.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        n = rows["n"][0].as_py()
        log = append_log(rows["digest"].to_pylist(), levels_over(n, most))
        return pa.table({"tree": rows["tree"][:1], "builder": rows["builder"][:1], "n": rows["n"][:1],
                         "log": pa.array([bytes.fromhex("".join(log))], pa.binary()), "top": [log[-1]]})

    tiers, nodes, width = [], leaves.select("tree", "builder", "place", "n", "digest"), FANOUT ** most
    while True:
        logs = staged(nodes.groupBy("tree", "builder").applyInArrow(
            build, "tree bigint, builder bigint, n bigint, log binary, top string"), "manifest-logs")
        tiers.append(logs)
        if (logs.agg(F.max("builder")).first()[0] or 0) == 0:
            return tiers
        nodes = logs.select("tree", F.expr(f"builder DIV {width}").alias("builder"), F.col("builder").alias("place"),
                            F.expr(f"(n + {width - 1}) DIV {width}").alias("n"), F.col("top").alias("digest"))


def seal(rows: DataFrame, part: str, order: str, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows``, which have a ``digest`` each, with one tree for each value of ``part``.

    Leaves ascend by ``order``, ties by digest; parts ascend with null first. All columns of
    ``rows`` stay with the leaves, so they should be few and short.
    """
    part_order = F.col(part).asc_nulls_first()
    numbered = staged(global_index(rows, part_order, F.col(order).asc_nulls_first(), F.col("digest"), name="row index"), "leaves")
    sizes = numbered.groupBy(part).agg(F.min("row index").alias("first"), F.count("*").alias("n"))
    trees = staged(global_index(sizes, part_order, name="tree"), "trees").withColumnRenamed(part, "own part")
    own = numbered.join(trees, F.col(part).eqNullSafe(F.col("own part"))).drop("own part")
    builder = F.expr(f"place DIV {FANOUT ** levels}")
    placed = own.withColumn("place", F.col("row index") - F.col("first")).withColumn("builder", builder)
    leaves = staged(placed.drop("row index", "first"), "leaves")
    logs = build_logs(leaves, levels)
    parts = logs[-1].select(F.lit(0).cast("bigint").alias("tree"), F.lit(trees.count()).cast("bigint").alias("n"),
                            F.col("tree").alias("place"), F.col("top").alias("digest")).withColumn("builder", builder)
    return Manifest(leaves, logs, parts, build_logs(parts, levels), levels)


def find_paths(leaves: DataFrame, logs: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """``leaves`` with their path: for each level up to the root, the digests before and after the node in its run.

    ``above`` has one row for each tree: tree, top and the path from there on.
    """
    def extract(rows: pa.Table, log: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        n, levels = len(rows), levels_over(log["n"][0].as_py(), most)
        digests, higher = log["log"][0].as_py().hex(), log["path"][0].as_py()
        before, after = [], []
        for level in range(levels):
            nodes = [digests[64 * i:64 * i + 64] for i in log_places(level, n, levels).tolist()]
            runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
            before.append(["".join(run[:i]) for run in runs for i in range(len(run))])
            after.append(["".join(run[i + 1:]) for run in runs for i in range(len(run))])

        def flat(own: list[list[str]], name: str) -> pa.Array:
            rest = [x[name] for x in higher]
            return pa.array([x for i in range(n) for x in [*(own[k][i // FANOUT ** k] for k in range(levels)), *rest]], pa.string())

        steps = pa.StructArray.from_arrays([flat(before, "before"), flat(after, "after")], names=["before", "after"])
        offsets = np.arange(n + 1, dtype=np.int32) * (levels + len(higher))
        return (rows.append_column("path", pa.ListArray.from_arrays(offsets, steps))
                .append_column("top", pa.array([log["top"][0].as_py()] * n)))

    for tier in range(len(logs) - 1, -1, -1):
        own = logs[tier].select("tree", "builder", "n", "log")
        if tier == len(logs) - 1:
            own = own.join(above, "tree")
        else:
            own = own.join(above.select("tree", F.col("place").alias("builder"), "path", "top"), ["tree", "builder"])
        nodes = leaves if tier == 0 else logs[tier - 1].select(
            "tree", F.expr(f"builder DIV {FANOUT ** most}").alias("builder"), F.col("builder").alias("place"))
        fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in nodes.schema)
        above = nodes.groupBy("tree", "builder").cogroup(own.groupBy("tree", "builder")).applyInArrow(
            extract, f"{fields}, path {PATH}, top string")
    return above


def prove(manifest: Manifest) -> DataFrame:
    """The leaves with part_root, root and the path that leads from each to the root."""
    last = manifest.part_logs[-1].first()
    parts = find_paths(manifest.parts, manifest.part_logs,
                       manifest.part_logs[-1].select("tree", "top", F.array().cast(PATH).alias("path")), manifest.levels)
    roots = staged(parts.select(F.col("place").alias("tree"), F.col("digest").alias("top"), "path"), "part-roots")
    found = find_paths(manifest.leaves, manifest.logs, roots, manifest.levels).drop("tree", "builder", "place", "n")
    return found.withColumnRenamed("top", "part_root").withColumn("root", F.lit(last and last.top))


def fold(digest: Column | str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda x, step: F.sha2(F.concat(step["before"], x, step["after"]), 256))


def verify_texts(docs: DataFrame, received: str, levels: int = LEVELS) -> DataFrame:
    """Seals ``docs`` and checks the texts that came back, in column ``received``, against the manifest.

    Columns: doc_id, leaf, part_root, root, path, received_leaf, folded_root, and verified, which
    is true if the received document is the sealed one. Documents have a tree for each language, in
    order of doc_id. Null fields have digests of their own; repeated rows are leaves each.
    """
    others = [F.col(x) for x in FIELDS[:-1]]
    leaves = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("digest"),
                         leaf_digest(*others, F.col(received)).alias("received_leaf"))
    proven = prove(seal(staged(leaves, "leaf-digests"), "lang", "doc_id", levels))
    folded = proven.withColumnRenamed("digest", "leaf").withColumn("folded_root", fold("received_leaf"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
