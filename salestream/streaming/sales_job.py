"""The streaming sales job: clean rows, rejected messages, first sightings and per-batch statistics.

Per micro-batch the job writes the clean rows, the rejected messages with the first
check they failed, the products that the membership filter meets for the first time,
and one statistics row per non-empty batch (distinct-name estimate, running top ten by
Count-Min estimate, processing time). Small batches cost little more than the overhead
of their Spark jobs, so the writes, which do not depend on each other, run side by side.

Restart safety: every output table is partitioned by ``batch_id`` and written
with dynamic partition overwrite, so a retried batch replaces its own
partitions. Sketch state is saved as one snapshot per micro-batch and a commit marker is
written last; a batch always starts from the newest committed snapshot older
than itself, so a half-finished attempt can never be counted twice. Checkpoint,
state and outputs live under one root.

A micro-batch may carry several logical batches (``batch_id`` values, such as
the days of a replay); they are processed in batch-id order with the same
results as one micro-batch each. With a live topic, ``batch_id`` is the
streaming epoch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from salestream.functions.text import row_line
from salestream.operators import bloom, count_min
from salestream.operators.cleaning import classify_messages, clean_from_classified
from salestream.plans.inputs import named_rows
from salestream.plans.parallelism import spread_narrow
from salestream.plans.rankings import approx_running_top, render_ranking, top_by
from salestream.settings import (BLOOM_EXPECTED_ITEMS, CLEAN_FIELDS, CMS_DEPTH, CMS_WIDTH, DISTINCT_RSD, TOP_N,
                                 bloom_shape)
from salestream.sources.topic import decode_payload
from salestream.streaming.documents import keyed
from salestream.streaming.workspace import exists, remove

OUTPUTS = ("sales_clean", "sales_rejected", "sales_new_products", "sales_stats", "sales_distinct_running")

# One row per Count-Min counter ("cell"), filter word ("word"), product name ("name") and the distinct sketch.
STATE_SCHEMA = "kind string, place long, value long, name string, sketch binary"
COMMITS_SCHEMA = "snapshot long"


def _utc_now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds").replace("+00:00", "Z")


def _side_by_side(spark: SparkSession, steps: list[Callable[[], None]]) -> None:
    """Run the steps at the same time; all have ended when this returns or raises."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            done.result()


class SalesStreamJob:
    """Stateful per-batch processing of order-line messages under one ``root`` folder.

    ``outputs`` names the tables to write under ``root``, all partitioned by ``batch_id``:
    ``sales_clean``, ``sales_rejected``, ``sales_new_products``, ``sales_stats`` and
    ``sales_distinct_running``. ``state/`` keeps sketch snapshots and ``checkpoint/`` source
    progress. With ``report`` the job also writes ``sales_report`` (batch_id,
    section, line) for every batch that received messages, and with
    ``console_rows`` it prints up to that many report lines per micro-batch. ``expected_products``
    sizes the membership filter; a job must keep the size it began with.
    ``hook(step, batch_ids)`` is called after each write step; it exists to test recovery.
    ``stored(spark, batch_ids)`` is called when all tables hold the clean rows and results of these batches.
    """

    def __init__(self, root: str, depth: int = CMS_DEPTH, width: int = CMS_WIDTH, top_n: int = TOP_N,
                 output_format: str = "parquet", output_options: dict[str, str] | None = None,
                 hook: Callable[[str, list[int]], None] | None = None,
                 seed_names: DataFrame | None = None, report: bool = False, console_rows: int = 0,
                 outputs: Iterable[str] = OUTPUTS, expected_products: int = BLOOM_EXPECTED_ITEMS,
                 stored: Callable[[SparkSession, list[int]], None] | None = None):
        self.root = root.rstrip("/")
        self.depth, self.width, self.top_n = depth, width, top_n
        self.output_format = output_format
        self.output_options = output_options or {}
        self.hook = hook
        self.stored = stored
        self.seed_names = seed_names
        self.report = report
        self.console_rows = console_rows
        self.outputs = frozenset(outputs)
        self.filter_bits, self.filter_hashes = bloom_shape(expected_products)
        self._saved: list[int] = []  # snapshots that this object has committed and not removed

    # ------------------------------------------------------------ locations
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    # ------------------------------------------------------------- outputs
    def _write(self, df: DataFrame, table: str) -> None:
        """Store the rows of whole batches; a repeated write replaces the rows of the first."""
        if self.output_format == "parquet":
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(self.path(table)))
        else:
            (keyed(df, table, "_id").write.format(self.output_format)
             .options(**{"operationType": "replace", "upsertDocument": "true", "idFieldList": "_id"})
             .options(**self.output_options).option("collection", table).mode("append").save())

    def _step(self, name: str, batch_ids: list[int]) -> None:
        if self.hook is not None:
            self.hook(name, batch_ids)

    # --------------------------------------------------------------- state
    def _last_snapshot(self, spark: SparkSession, before: int) -> int | None:
        """Newest committed snapshot below ``before``; stored commits are read only after a restart.

        Only a missing folder means that nothing was committed; a failed read stops the job.
        """
        earlier = [n for n in self._saved if n < before]
        if earlier:
            return max(earlier)
        if not exists(spark, self.path("state/commits")):
            return None
        commits = spark.read.schema(COMMITS_SCHEMA).option("recursiveFileLookup", "true").parquet(
            self.path("state/commits"))
        return commits.filter(F.col("snapshot") < before).agg(F.max("snapshot")).first()[0]

    def _prior_state(self, spark: SparkSession, before: int) -> DataFrame:
        snapshot = self._last_snapshot(spark, before)
        if snapshot is not None:
            return spark.read.schema(STATE_SCHEMA).parquet(self.path(f"state/snapshots/{snapshot}"))
        if self.seed_names is None:
            return spark.createDataFrame([], STATE_SCHEMA)
        words = bloom.build(self.seed_names.select("product_name"), bits=self.filter_bits, hashes=self.filter_hashes)
        return _state_rows("word", place="word_idx", value="bits", rows=words)

    def _commit(self, spark: SparkSession, snapshot: int) -> None:
        """Mark a snapshot as valid, and remove those older than the one before it.

        The one before stays, since the streaming engine may repeat the latest micro-batch.
        """
        spark.createDataFrame(pa.table({"snapshot": [snapshot]})).write.mode("overwrite").parquet(
            self.path(f"state/commits/{snapshot}"))
        self._saved = sorted({*self._saved, snapshot})
        while len(self._saved) > 2:
            old = self._saved.pop(0)
            remove(spark, self.path(f"state/commits/{old}"))
            remove(spark, self.path(f"state/snapshots/{old}"))

    # ----------------------------------------------------------- per batch
    def process(self, classified: DataFrame, batch_id: int | None = None) -> None:
        """Process one micro-batch of messages as :meth:`classify` returns them.

        ``batch_id`` is given when the messages have no such column. It is added behind the
        cache, so that the code generated for parsing is the same in every micro-batch.
        """
        spark = classified.sparkSession
        classified = classified.persist()
        kept = [classified]
        if batch_id is not None:
            classified = classified.withColumn("batch_id", F.lit(batch_id).cast("long"))
        try:
            is_clean = F.col("reason").isNull()
            name = F.when(is_clean, F.trim("Product_Name"))
            # One row per logical batch of this micro-batch: a bounded list.
            summary = classified.groupBy("batch_id").agg(
                F.count(F.when(is_clean, 1)).alias("clean_rows"), F.count("reason").alias("rejected"),
                F.approx_count_distinct(name, DISTINCT_RSD).alias("unique"),
                F.hll_sketch_agg(F.when(name != "", name)).alias("sketch")).orderBy("batch_id").collect()
            filled = [r for r in summary if r.clean_rows]
            steps, state = [], []
            if "sales_rejected" in self.outputs and any(r.rejected for r in summary):
                rejected = classified.filter(~is_clean).select("batch_id", "partition", "offset", "payload", "reason")
                steps.append(lambda: self._write(rejected, "sales_rejected"))
            if filled or (self.report and summary):
                steps += self._clean_steps(classified, summary, filled, state, kept)
            _side_by_side(spark, steps)
            if filled and state:
                self._commit(spark, filled[-1].batch_id)
            if filled:
                self._step("commit", [r.batch_id for r in filled])
                if self.stored is not None:
                    self.stored(spark, [r.batch_id for r in filled])
        finally:
            for df in reversed(kept):
                df.unpersist()

    def _clean_steps(self, classified: DataFrame, summary: list[Row], filled: list[Row], state: list[DataFrame],
                     kept: list[DataFrame]) -> list[Callable[[], None]]:
        """The writes of a micro-batch's clean rows, results and new state, which goes to ``state``.

        Outputs that need no state leave it empty, and then no snapshot is written. Frames to release go to ``kept``.
        """
        spark = classified.sparkSession
        ids = [r.batch_id for r in filled]
        prior = self._prior_state(spark, summary[0].batch_id)
        now = F.lit(_utc_now())
        clean = clean_from_classified(classified, keep=("batch_id", "partition", "offset"))
        # A cached plan keeps its partitioning (adaptive execution may not coalesce it), so small per-batch
        # aggregates are dealt to the cluster's cores before caching. A coalesce would have one task hold the
        # hash tables of many shuffle partitions.
        units = (named_rows(clean).groupBy("batch_id", F.col("Product_Name").alias("product_name"))
                 .agg(F.sum(F.col("Quantity_int").cast("long")).alias("qty_sum"))
                 .repartition(spark.sparkContext.defaultParallelism, "product_name").persist())
        kept.append(units)
        steps: list[Callable[[], None]] = []

        def output(step: str, table: str, rows: DataFrame) -> None:
            def write() -> None:
                self._write(rows, table)
                self._step(step, ids)
            if filled and table in self.outputs:
                steps.append(write)

        output("clean", "sales_clean", clean)
        sightings = None
        if self.report or "sales_new_products" in self.outputs:
            shape = {"bits": self.filter_bits, "hashes": self.filter_hashes}
            words = prior.filter("kind = 'word'").select(F.col("place").alias("word_idx"), F.col("value").alias("bits"))
            firsts = units.groupBy("product_name").agg(F.min("batch_id").alias("batch_id"))
            sightings = bloom.first_claims(firsts, known=words, **shape)
            output("new_products", "sales_new_products",
                   sightings.select("batch_id", "product_name", now.alias("first_seen_at")))
            state.append(_state_rows("word", place="word_idx", value="bits",
                                     rows=bloom.merge(words, bloom.build(units.select("product_name"), **shape))))
        if self.report or "sales_stats" in self.outputs:
            ranked = self._ranking(units, prior, [r.batch_id for r in (summary if self.report else filled)], state, kept)
            counts = spark.createDataFrame(pa.table({
                "batch_id": pa.array(ids, pa.int64()),
                "unique_products_approx": pa.array([r.unique for r in filled], pa.int64())}))
            text = F.coalesce("text", F.lit("")).alias("top10_products_approx")
            output("stats", "sales_stats", counts.join(render_ranking(ranked, "value"), "batch_id", "left").select(
                "batch_id", "unique_products_approx", text, now.alias("created_at")))
            if self.report:
                steps.append(lambda: self._report(clean, sightings, ranked, summary))
        if "sales_distinct_running" in self.outputs:
            running = self._running_distinct(spark, filled, prior)
            output("distinct", "sales_distinct_running", running.select("batch_id", "products_so_far"))
            state.append(_state_rows("distinct", sketch="sketch", rows=running.filter(F.col("batch_id") == max(ids, default=0))))

        def save() -> None:
            snapshot = state[0]
            for part in state[1:]:
                snapshot = snapshot.unionByName(part)
            snapshot.write.mode("overwrite").parquet(self.path(f"state/snapshots/{ids[-1]}"))
            self._step("state", ids)

        if filled and state:
            steps.append(save)
        return steps

    def _ranking(self, units: DataFrame, prior: DataFrame, batch_ids: list[int], state: list[DataFrame],
                 kept: list[DataFrame]) -> DataFrame:
        """(batch_id, rank, product_name, value) of every listed batch; adds counters and names to ``state``."""
        place = F.col("place")
        before = prior.filter("kind = 'cell'").select(
            F.floor(place / self.width).cast("int").alias("row_idx"), (place % self.width).cast("int").alias("bucket"),
            F.col("value").alias("total"))
        # At most depth x width counters.
        cells = count_min.merge(before, count_min.build(units, depth=self.depth, width=self.width)).repartition(1).persist()
        known = prior.filter("kind = 'name'").select(F.col("name").alias("product_name"))
        names = known.unionByName(units.select("product_name")).distinct()
        state.append(_state_rows("cell", place=F.col("row_idx") * self.width + F.col("bucket"), value="total", rows=cells))
        state.append(_state_rows("name", name="product_name", rows=names))
        if len(batch_ids) == 1:
            estimates = count_min.estimate(names, cells, depth=self.depth, width=self.width, out="value")
            ranked = top_by(estimates, "value", self.top_n).withColumn("batch_id", F.lit(batch_ids[0]).cast("long"))
        else:
            every = units.sparkSession.createDataFrame(pa.table({"batch_id": pa.array(batch_ids, pa.int64())}))
            ranked = approx_running_top(units, every, self.top_n, self.depth, self.width, prior_cells=before,
                                        prior_candidates=known,
                                        batch_range=(len(batch_ids), batch_ids[0], batch_ids[-1]))
        ranked = ranked.persist()
        kept += [cells, ranked]
        return ranked

    def _running_distinct(self, spark: SparkSession, filled: list[Row], prior: DataFrame) -> DataFrame:
        """(batch_id, sketch, products_so_far): the distinct-name sketch over all batches so far.

        Each batch adds one HLL sketch of its names; earlier batches enter only
        through the saved sketch, so no batch is read twice.
        """
        rows = spark.createDataFrame(pa.table({"batch_id": pa.array([r.batch_id for r in filled], pa.int64()),
                                               "sketch": pa.array([bytes(r.sketch) for r in filled], pa.binary())}))
        rows = rows.unionByName(prior.filter("kind = 'distinct'").select(
            F.lit(None).cast("long").alias("batch_id"), "sketch"))
        w = Window.orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        union = F.hll_union_agg("sketch", True).over(w)
        return (rows.select("batch_id", union.alias("sketch")).filter(F.col("batch_id").isNotNull())
                .withColumn("products_so_far", F.hll_sketch_estimate("sketch")))

    def _report(self, clean: DataFrame, sightings: DataFrame, ranked: DataFrame, summary: list[Row]) -> None:
        """Report lines of every batch with messages: rows, new products, running top ten, distinct estimate."""
        rows = clean.select("batch_id", F.lit("row").alias("section"),
                            row_line(*CLEAN_FIELDS).alias("line"))
        new = sightings.select("batch_id", F.lit("new").alias("section"), F.col("product_name").alias("line"))
        top = ranked.select("batch_id", F.lit("top").alias("section"),
                            F.concat(F.col("product_name"), F.lit(" -> "), F.col("value").cast("string")).alias("line"))
        unique = clean.sparkSession.createDataFrame(pa.table({
            "batch_id": pa.array([r.batch_id for r in summary], pa.int64()), "section": ["unique"] * len(summary),
            "line": [str(r.unique) for r in summary]}))
        lines = rows.unionByName(new).unionByName(top).unionByName(unique)
        self._write(lines, "sales_report")
        if self.console_rows:
            lines.orderBy("batch_id", "section").show(self.console_rows, truncate=False)

    # -------------------------------------------------------------- stream
    def classify(self, messages: DataFrame, batch_column: str | None = "batch_id") -> DataFrame:
        """Typed topic rows with the first check that each failed; only rejected rows keep their payload."""
        extra = (batch_column,) if batch_column else ()
        payloads = messages.select("partition", "offset", *extra, decode_payload(F.col("value")).alias("payload"))
        classified = classify_messages(payloads, extra=extra)
        return classified.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))

    def clean_batch(self, messages: DataFrame, batch_column: str | None = "batch_id") -> DataFrame:
        """Clean rows of topic rows, with the logical batch id when there is one."""
        extra = (batch_column,) if batch_column else ()
        return clean_from_classified(self.classify(messages, batch_column), keep=(*extra, "partition", "offset"))

    def run_batch(self, messages: DataFrame, epoch_id: int, batch_column: str | None = "batch_id") -> None:
        """Process the topic rows of one micro-batch; repeating it changes nothing but processing times."""
        # A narrow batch (a few large files) is spread over the cores first, so that parsing runs in parallel.
        classified = self.classify(spread_narrow(messages) if batch_column else messages, batch_column)
        self.process(classified, epoch_id if batch_column is None else None)

    def start(self, messages: DataFrame, batch_column: str | None = "batch_id", trigger: dict | None = None,
              read_batch: Callable[[int], DataFrame] | None = None, attempts: int = 1):
        """Start the streaming query over ``messages`` (a streaming frame of topic rows).

        With ``read_batch`` the stream only sets the pace, and the topic rows of a micro-batch are
        ``read_batch(epoch_id)``. With ``attempts`` above 1 every micro-batch is repeated, as after
        a failure, to rehearse retries against a store.
        """

        def each(batch: DataFrame, epoch_id: int) -> None:
            for _ in range(attempts):
                self.run_batch(read_batch(epoch_id) if read_batch else batch, epoch_id, batch_column)

        writer = messages.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(each)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    # ------------------------------------------------------------ read back
    def read(self, spark: SparkSession, table: str, schema=None) -> DataFrame:
        """A stored table; with ``schema`` also before the first batch with rows, as an empty table."""
        reader = spark.read
        if schema is not None and not exists(spark, self.path(table)):
            return spark.createDataFrame([], schema)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table)).withColumn("batch_id", F.col("batch_id").cast("long"))


def _state_rows(kind: str, rows: DataFrame, **columns) -> DataFrame:
    """``rows`` in the layout of the state table; columns that ``kind`` does not use are NULL."""
    layout = [field.split() for field in STATE_SCHEMA.split(", ")[1:]]
    cells = [columns.get(name, F.lit(None)) for name, _ in layout]
    return rows.select(F.lit(kind).alias("kind"), *[(F.col(c) if isinstance(c, str) else c).cast(type_).alias(name)
                                                    for c, (name, type_) in zip(cells, layout)])
