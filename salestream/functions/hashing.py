"""Hash positions for the Count-Min sketch and the Bloom filter.

Position ``i`` of a key is the first 15 hex digits (60 bits) of
``md5("<i>:<key>")`` modulo the table size. The rule is plain SQL, so any engine
that has md5 can rebuild the same sketch, and the hashes are computed once per
distinct key, never per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_position(key: Column, index: Column | int, size: int) -> Column:
    number = F.lit(index).cast("string")
    digest = F.md5(F.concat(number, F.lit(":"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(size))


def hash_positions(key: Column, count: int, size: int) -> Column:
    """Array of ``count`` positions in [0, size) for ``key``; one expression for all, which keeps plans small."""
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: hash_position(key, i, size))
