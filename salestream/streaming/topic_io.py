"""Topic I/O as streaming and batch writes: subscribe from the earliest offset, publish records.

A live deployment uses the Kafka source and sink; offline, the topic is a folder
of Parquet files with the same message columns, which the file stream source
follows in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestream.sources.topic import decode_payload
from salestream.streaming.workspace import stored

SLICE_BYTES = 128 << 20


def payload_stream(messages: DataFrame) -> DataFrame:
    """Every message as partition, offset, timestamp and payload text (key and metadata dropped)."""
    return messages.select("partition", "offset", "timestamp", decode_payload(F.col("value")).alias("payload"))


def drain_to_table(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run ``stream`` until its source is exhausted, appending to a Parquet table at ``path``.

    The file sink commits each micro-batch once through its own log, so a restart
    with the same checkpoint neither loses nor repeats rows.
    """
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def publish(records: DataFrame, *, bootstrap_servers: str | None = None, topic: str | None = None,
            path: str | None = None, order: tuple[str, ...] = ()) -> None:
    """Publish one unkeyed message per row of ``records`` (``value`` bytes plus ``headers``).

    Rows are range-partitioned and sorted by ``order`` first, so that within one topic
    partition the offsets follow that order. With ``path`` the topic is a Parquet folder
    and each output file is one partition, its offsets numbered in write order.
    """
    staged = records
    if order:
        parts = max(1, records.sparkSession.sparkContext.defaultParallelism)
        staged = records.repartitionByRange(parts, *order[:2]).sortWithinPartitions(*order)
    if bootstrap_servers is not None:
        (staged.select(F.lit(None).cast("binary").alias("key"), "value", "headers").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    if path is None:
        raise ValueError("give bootstrap_servers and topic, or path")
    numbered = staged.withColumns({
        "partition": F.spark_partition_id(),
        "offset": F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        "timestamp": F.current_timestamp(),
        "key": F.lit(None).cast("binary"),
    })
    numbered.select("partition", "offset", "timestamp", "key", "value", "headers").write.mode("error").parquet(path)


def with_partition(records: DataFrame, key: str, partitions: int) -> DataFrame:
    """``records`` with the topic partition of each, dealt by ``key``. A null key counts as a key of its own."""
    return records.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))


def keyed_frame(records: DataFrame, key: str, order: tuple[str, ...], partitions: int) -> DataFrame:
    """``records`` (``key`` and value) with the topic partition of each, sorted within by ``order``.

    One task holds the rows of one topic partition, so no two write to the same one and the order stays.
    """
    return with_partition(records, key, partitions).repartitionById(partitions, "partition").sortWithinPartitions(*order)


def numbered_frame(records: DataFrame, order: tuple[str, ...], partitions: int, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``records`` with their ``offset``: their place in ``order`` within their topic partition, from 0 on.

    ``order`` begins with a timestamp. Each topic partition is cut by it into slices of about ``slice_bytes`` of values,
    one for each task, so that no task has to sort a whole partition. ``records`` is read several times.
    """
    moment = F.unix_micros(order[0])
    sizes = records.groupBy("partition").agg(F.sum(F.octet_length("value")).alias("size"))
    slices = (sizes.agg(F.max("size")).first()[0] or 0) // slice_bytes + 1
    ends = records.agg(F.percentile_approx(moment, [i / slices for i in range(1, slices + 1)])).first()[0] or [0]
    number = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < moment))
    cut = records.withColumn("slice", F.col("partition") * slices + number)
    earlier = Window.partitionBy("partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("partition", "slice").agg(F.count(F.lit(1)).alias("rows")).select(
        "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    dealt = cut.join(F.broadcast(starts), "slice").repartitionById(partitions * slices, "slice").sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.withColumn("offset", F.col("start") + place).drop("slice", "start")


def publish_keyed(records: DataFrame, *, key: str, order: tuple[str, ...], partitions: int, bootstrap_servers: str | None = None,
                  topic: str | None = None, path: str | None = None) -> None:
    """Publish one message per row of ``records``; all rows with the same ``key`` go to one partition, in order.

    With ``path`` the topic is a Parquet folder, with offsets from 0 on in every partition.
    """
    message = [F.col(key).cast("binary").alias("key"), "value", "partition"]
    if bootstrap_servers is not None:
        # A producer that resends a failed request behind a later one would break the order.
        (keyed_frame(records, key, order, partitions).select(*message).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.enable.idempotence", "true").option("topic", topic).save())
        return
    if path is None:
        raise ValueError("give bootstrap_servers and topic, or path")
    ready = stored(with_partition(records, key, partitions), "keyed_messages")
    numbered_frame(ready, order, partitions).select(*message, "offset").write.mode("error").parquet(path)


def header_value(name: str):
    """Text of message header ``name``."""
    return F.element_at(F.filter(F.col("headers"), lambda h: h["key"] == name), 1)["value"].cast("string")
