"""At-least-once delivery: find and drop byte-identical redelivered payloads.

Copies are grouped by the SHA-256 digest of the payload bytes (computed from the
raw bytes, before UTF-8 repair) rather than by the bytes themselves, so the
shuffle carries 32 bytes of key per message. The first copy is the one with the
earliest timestamp, then the lower partition, then the lower offset; it is
picked with ``min`` over a struct that starts with those three fields, inside
the aggregation, so each plan is one pass with partial aggregation: a payload
sent many times collapses map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_COPY_ORDER = ("timestamp", "partition", "offset")


def payload_digest(value: Column) -> Column:
    return F.sha2(value, 256)


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """One row per payload delivered at least twice.

    ``messages`` has digest, timestamp, partition, offset and order_id (the parsed
    Order_ID, NULL when the message is not kept); empty and NULL payloads are
    skipped by the caller.
    """
    groups = (messages.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct(*FIRST_COPY_ORDER)).alias("first"),
                   F.max("timestamp").alias("last_at"),
                   F.max("order_id").alias("order_id"))
              .filter(F.col("copies") >= 2))
    return groups.select(F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset"), "copies",
                         F.col("first.timestamp").alias("first_at"), "last_at", "order_id")


def first_copies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Keep, per digest, only the row of the first copy; returns ``columns``.

    ``rows`` has digest, timestamp, partition, offset and ``columns``.
    """
    rest = [c for c in columns if c not in FIRST_COPY_ORDER]
    first = F.min(F.struct(*FIRST_COPY_ORDER, *rest)).alias("w")
    return rows.groupBy("digest").agg(first).select(*[F.col(f"w.{c}").alias(c) for c in columns])
