"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node reachable from it.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then does the
    same for the smaller ones, until nothing changes: then every component is a star. Only
    counts come to the driver.
    """
    edges = _ordered(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    edges = staged(edges, "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _hung(_ordered(large))
        small = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = staged(_ordered(small.select("e.*")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _hung(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest among a and all its neighbours in ``edges``."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(lows, "a")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that join what is near each other among items 0 to n - 1.

    ``near(i, rest)`` tells which of the items ``rest`` are near item i. The search goes breadth
    first, and an item that has been reached is not looked at again, so a dense group costs
    little more than its size.
    """
    rest, found, parents = np.arange(n), [], []
    while len(rest):
        wave, rest = [int(rest[0])], rest[1:]
        while wave and len(rest):
            one = wave.pop()
            hit = near(one, rest)
            if hit.any():
                new, rest = rest[hit], rest[~hit]
                found.append(new)
                parents.append(np.full(len(new), one))
                wave.extend(new.tolist())
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *parents])
