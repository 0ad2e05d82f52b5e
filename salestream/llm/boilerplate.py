"""Removal of boilerplate lines: lines that many sites carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.staging import staged

MIN_SITES = 8
LG_K = 12
MARGIN = 0.1


def site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """(doc_id, text_key, at, line, site, whole) for every line with words; ``whole`` hashes all such lines of the text."""
    def line_hash(line: Column) -> Column:
        bare = F.trim(line, F.lit(" \t\r\x0b\x0c"))
        return F.when(bare != "", F.xxhash64(bare))

    hashes = F.transform(F.split("text", "\n"), line_hash)
    rows = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64(site).alias("site"), hashes.alias("lines"))
    each = rows.select("*", F.xxhash64(F.array_compact("lines")).alias("whole"), F.posexplode("lines").alias("at", "line"))
    return each.where("line IS NOT NULL").select("doc_id", "text_key", "at", "line", "site", "whole")


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first_id): lines on at least ``min_sites`` sites and in as many different texts.

    Each line gets a HyperLogLog sketch of its sites and one of its texts, merged by
    aggregation, so that a line found everywhere costs no more than others. Where an estimate is
    within MARGIN of the limit, the distinct values are counted exactly. Copies of one document on
    many sites are one text, and so keep their lines. Near copies are not: by what they share, an
    edited copy looks like a short page with a long footer.
    """
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", LG_K).alias("sites"), F.hll_sketch_agg("whole", LG_K)
                                         .alias("texts"), F.min("doc_id").alias("first_id"))
    spread = F.least(F.hll_sketch_estimate("sites"), F.hll_sketch_estimate("texts"))
    found = staged(sketches.select("line", "first_id", spread.alias("spread"))
                   .where(F.col("spread") >= min_sites * (1 - MARGIN)), "widespread-lines")
    sure = found.where(F.col("spread") > min_sites * (1 + MARGIN)).select("line", "first_id")
    near = found.where(F.col("spread") <= min_sites * (1 + MARGIN)).select("line", "first_id")
    own = lines.join(near, "line")
    enough = None
    for value in ("site", "whole"):
        counts = own.select("line", "first_id", value).distinct().groupBy("line", "first_id").count()
        counts = counts.where(F.col("count") >= min_sites).select("line", "first_id")
        enough = counts if enough is None else enough.join(counts.select("line"), "line", "left_semi")
    return sure.unionByName(enough)


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """All rows and columns of ``docs``, their texts without boilerplate lines, and n_lines_removed.

    The document with the smallest doc_id keeps the line, so no line vanishes from the corpus.
    Null and empty texts stay as they are, and so do blank lines. Documents without a site count
    as one site. An existing column n_lines_removed is replaced.
    """
    lines = staged(site_lines(docs, site), "lines")
    common = widespread_lines(lines, min_sites)
    extra = lines.join(common, "line").where("doc_id IS NULL OR first_id IS NULL OR doc_id > first_id")
    marks = extra.groupBy("text_key", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")).agg(
        F.collect_set("at").alias("removed"))
    keyed = docs.drop("n_lines_removed").select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit("")).alias("id_key"))
    joined = keyed.join(marks, ["text_key", "id_key"], "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias("n_lines_removed"))
