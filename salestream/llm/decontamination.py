"""Benchmark decontamination: documents that hold word windows of test items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.staging import staged

WINDOW = 10
BROADCAST_HASHES = 2_000_000  # rows of one or two hashes, some 100 MB as a hash table
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """ASCII letters and digits and all characters beyond ASCII make words; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")


def window_hashes(hashes: str, width: int) -> Column:
    """One hash for every run of ``width`` words, from the hashes of the words."""
    last = F.size(hashes) - F.lit(width) + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, width)))
                  ).otherwise(F.array().cast("array<bigint>"))


def word_hashes(found: str) -> Column:
    return F.transform(found, lambda w: F.xxhash64(F.lower(w)))


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """(item_id, width, hash, phrase) for each window of each item; a shorter item is one window, an empty one none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("found")).where("size(found) > 0")
    items = items.withColumn("width", F.least(F.size("found"), F.lit(width)))
    starts = items.select("*", F.explode(F.sequence(F.lit(1), F.size("found") - F.col("width") + 1)).alias("i"))
    run = starts.select("item_id", "width", F.slice("found", F.col("i"), F.col("width")).alias("run"))
    return run.select("item_id", "width", F.xxhash64(word_hashes("run")).alias("hash"), phrase(F.col("run")).alias("phrase")
                      ).distinct()


def phrase(run: Column) -> Column:
    return F.translate(F.array_join(run, " "), UPPER, LOWER)


def row_key(keep: list[str]) -> list[Column]:
    """Two hashes that name a row by its text and by all of it; rows that share both have the same hits."""
    return [F.xxhash64("text").alias("text_key"), F.xxhash64(*(F.col(f"`{c}`") for c in keep), "text").alias("row_key")]


def hashed_windows(found: DataFrame, widths: list[int]) -> DataFrame:
    """(text_key, row_key, at, width, hash) for each window of each width of the rows' words."""
    hashes = found.select("text_key", "row_key", word_hashes("found").alias("hashes"))
    sets = [F.struct(F.lit(n).alias("width"), window_hashes("hashes", n).alias("all")) for n in widths]
    each = hashes.select("text_key", "row_key", F.explode(F.array(*sets)).alias("set"))
    return each.select("text_key", "row_key", F.col("set.width").alias("width"), F.posexplode("set.all").alias("at", "hash"))


def lookup(hashes: DataFrame, rows: int) -> DataFrame:
    """One side of a join, of ``rows`` rows: up to BROADCAST_HASHES are broadcast; beyond that Spark shuffles both sides."""
    return F.broadcast(hashes) if rows <= BROADCAST_HASHES else hashes


def proven_hits(texts: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """(text_key, row_key, spans, items) of the rows of ``texts`` (text and its keys) that hold a window of an item.

    First only hashes are looked up, so no words travel with them. Up to BROADCAST_HASHES window hashes of the
    benchmark are broadcast; beyond that Spark shuffles the hashes of both sides. The few places found are
    stored; their words alone are then read from the texts and compared with those of the items.
    """
    windows = staged(item_windows(benchmark, width), "benchmark-windows")
    known = windows.groupBy("width").count().collect()  # one row for each width, at most ``width``
    hashes = lookup(windows.select("hash").distinct(), sum(r["count"] for r in known))
    found = texts.select("text_key", "row_key", words(F.col("text")).alias("found"))
    widths = sorted(r.width for r in known)
    if not widths:
        none = "text_key bigint, row_key bigint, spans array<struct<at: int, n: int>>, items array<{}>"
        item_type = benchmark.schema["item_id"].dataType.simpleString()
        return texts.sparkSession.createDataFrame([], none.format(item_type))
    places = hashed_windows(found, widths).join(hashes, "hash", "left_semi")
    listed = staged(places.groupBy("text_key", "row_key").agg(
        F.collect_set(F.struct("at", "width", "hash")).alias("places")), "benchmark-places")
    keys = ["text_key", "row_key"]
    few = texts.join(lookup(listed.select(keys), listed.count()), keys, "left_semi").dropDuplicates(keys)
    shown = few.join(listed, keys).select(*keys, words(F.col("text")).alias("found"), "places")
    runs = F.transform("places", lambda p: F.struct(
        p.at.alias("at"), p.width.alias("width"), p.hash.alias("hash"),
        phrase(F.slice("found", p.at + 1, p.width)).alias("phrase")))
    each = shown.select("text_key", "row_key", F.explode(runs).alias("run")).select("text_key", "row_key", "run.*")
    proven = each.join(windows, ["hash", "width", "phrase"]).groupBy("text_key", "row_key").agg(
        F.sort_array(F.collect_set(F.struct("at", F.col("width").alias("n")))).alias("spans"),
        F.collect_set("item_id").alias("items"))
    return staged(proven, "benchmark-hits")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], width: int = WINDOW) -> DataFrame:
    """Columns ``keep`` of every row, n_words, spans (first word, number of words) and the items found there.

    Each row is judged alone, so repeated rows all get their result; rows without hits have empty lists.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), "text", *row_key(keep))
    hits = proven_hits(rows.select("text", "text_key", "row_key"), benchmark, width)
    counted = rows.select("kept", "text_key", "row_key", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(hits, ["text_key", "row_key"], "left").select(
        "kept.*", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))


def hit_words(spans: str = "spans") -> Column:
    """How many words lie in at least one span; the spans are in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(total: Column, span: Column) -> Column:
        end = F.greatest(total.end, span.at + span.n)
        return F.struct(end.alias("end"), (total.n + end - F.greatest(total.end, F.least(span.at, end))).alias("n"))

    return F.aggregate(spans, start, add, lambda total: total.n)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text", *row_key(["doc_id"]))
    hits = proven_hits(rows.select("text", "text_key", "row_key"), benchmark, width)
    keys = ["text_key", "row_key"]
    return rows.join(lookup(hits.select(keys), hits.count()), keys, "left_anti").select("row.*")
