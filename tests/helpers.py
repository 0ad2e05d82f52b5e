"""Shared helpers for tests: read the topic with pyarrow and write small tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from model import classify, day_batch


def topic_rows(tables_dir: str):
    t = pq.read_table(os.path.join(tables_dir, "sale_messages.parquet")).to_pylist()
    return t


def model_clean(tables_dir: str):
    """{(partition, offset): (batch_id, reason, row)} for every message."""
    out = {}
    for m in topic_rows(tables_dir):
        reason, row = classify(m["value"])
        out[(m["partition"], m["offset"])] = (day_batch(m["timestamp"]), reason, row)
    return out


def write_messages(tables_dir: str, payloads, start_ts=None):
    """Write a sale_messages table of the given payloads (bytes or None), one per day by default."""
    import datetime as dt
    start_ts = start_ts or dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = {"partition": [], "offset": [], "timestamp": [], "timestamp_type": [], "topic": [], "key": [],
            "value": []}
    for i, p in enumerate(payloads):
        if isinstance(p, tuple):
            day, p = p
        else:
            day = 0
        rows["partition"].append(0)
        rows["offset"].append(i)
        rows["timestamp"].append(start_ts + dt.timedelta(days=day, seconds=i))
        rows["timestamp_type"].append(0)
        rows["topic"].append("t")
        rows["key"].append(None)
        rows["value"].append(p)
    schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                        ("timestamp_type", pa.int32()), ("topic", pa.string()), ("key", pa.binary()),
                        ("value", pa.binary())])
    pq.write_table(pa.table(rows, schema=schema), os.path.join(tables_dir, "sale_messages.parquet"))


def message_stream(spark, tables_dir: str, path: str, days: int):
    """A file stream of the topic rows with their day as batch_id, ``days`` days in each micro-batch."""
    from pyspark.sql import functions as F

    from salestream.functions.batches import day_batch
    messages = spark.read.parquet(os.path.join(tables_dir, "sale_messages.parquet")).withColumn(
        "batch_id", day_batch(F.col("timestamp")))
    chunks = messages.withColumn("chunk", F.floor(F.col("batch_id") / days))
    os.makedirs(path)
    for r in chunks.select("chunk").distinct().orderBy("chunk").collect():
        name = os.path.join(path, f"{r.chunk}.parquet")
        pq.write_table(chunks.filter(F.col("chunk") == r.chunk).drop("chunk").toArrow(), name)
        os.utime(name, (1_000_000_000 + r.chunk * 10,) * 2)
    return spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1").parquet(path)
