"""Bloom filter (Bloom, 1970) of product names as a DataFrame of 64-bit words.

The filter is the table ``(word_idx, bits)``: a name sets ``hashes`` bit
positions, and a probe is a member when all of its bits are set, so there are no
false negatives. The table has at most bits/64 rows (14,977 for the default
size), a bound independent of the input, so it is broadcast for probes.

Sequential test-then-insert, where each name is tested against the filter of all
names inserted before it, needs no loop: a name is new exactly when it is the
first, in (batch, name) order, to claim one of its bit positions. One
aggregation per bit position finds those first claimants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.functions.hashing import hash_positions
from salestream.settings import bloom_shape

BITS, HASHES = bloom_shape()


def _bit_mask():
    """The 64-bit word mask of bit position ``pos``."""
    return F.expr("shiftleft(1L, cast(pos % 64 as int))")


def name_bits(names: DataFrame, key: str = "product_name", bits: int = BITS, hashes: int = HASHES) -> DataFrame:
    """One row per (name, distinct bit position): the name's columns plus ``pos``."""
    return names.select("*", F.explode(F.array_distinct(hash_positions(F.col(key), hashes, bits))).alias("pos"))


def build(names: DataFrame, key: str = "product_name", bits: int = BITS, hashes: int = HASHES) -> DataFrame:
    """The filter holding every non-NULL name: ``(word_idx, bits)`` with non-zero words."""
    positions = name_bits(names.select(key).filter(F.col(key).isNotNull()).distinct(), key, bits, hashes)
    return (positions.select((F.col("pos") / 64).cast("long").alias("word_idx"),
                             _bit_mask().alias("mask"))
            .groupBy("word_idx").agg(F.bit_or("mask").alias("bits")))


def merge(*filters: DataFrame) -> DataFrame:
    """Union of filters of the same shape: word-wise OR."""
    union = filters[0]
    for f in filters[1:]:
        union = union.unionByName(f)
    return union.groupBy("word_idx").agg(F.bit_or("bits").alias("bits"))


def probe(names: DataFrame, words: DataFrame, key: str = "product_name", bits: int = BITS,
          hashes: int = HASHES, out: str = "might_contain") -> DataFrame:
    """``(key, might_contain)`` for every distinct name; NULL names give false."""
    distinct = names.select(key).distinct()
    positions = name_bits(distinct.filter(F.col(key).isNotNull()), key, bits, hashes)
    with_words = positions.withColumn("word_idx", (F.col("pos") / 64).cast("long")).join(
        F.broadcast(words.select("word_idx", "bits")), "word_idx", "left")
    is_set = F.coalesce(F.col("bits"), F.lit(0).cast("long")).bitwiseAND(
        _bit_mask()) != 0
    hits = with_words.groupBy(key).agg(F.bool_and(is_set).alias(out))
    nulls = distinct.filter(F.col(key).isNull()).withColumn(out, F.lit(False))
    return hits.unionByName(nulls)


def first_claims(firsts: DataFrame, key: str = "product_name", order: str = "batch_id",
                 bits: int = BITS, hashes: int = HASHES, known: DataFrame | None = None) -> DataFrame:
    """Names that a sequential test-then-insert would announce, with their ``order`` value.

    ``firsts`` holds each name once with the ``order`` value (batch id) of its first
    appearance; names of one batch are tested in ascending name order. ``known``
    optionally holds filter words set before the first batch: positions already
    set there cannot be claimed.
    """
    positions = name_bits(firsts.select(order, key), key, bits, hashes)
    if known is not None:
        preset = known.select("word_idx", "bits")
        positions = positions.withColumn("word_idx", (F.col("pos") / 64).cast("long")).join(
            F.broadcast(preset), "word_idx", "left")
        set_before = F.coalesce(F.col("bits"), F.lit(0).cast("long")).bitwiseAND(
            _bit_mask()) != 0
        positions = positions.filter(~set_before).drop("word_idx", "bits")
    winners = positions.groupBy("pos").agg(F.min(F.struct(order, key)).alias("w"))
    return winners.select(F.col(f"w.{order}").alias(order), F.col(f"w.{key}").alias(key)).distinct()
