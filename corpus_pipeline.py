"""A pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.llm import queries
from salestream.llm.boilerplate import drop_boilerplate
from salestream.llm.decontamination import drop_contaminated
from salestream.llm.fingerprints import keep_one_of_each
from salestream.llm.packing import pack, sequences
from salestream.llm.quality import KEEP_FROM, score_quality
from salestream.llm.staging import staged


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality network does not take for junk."""
    scored = score_quality(docs, queries.fitted_quality(spark, tables_dir), docs.columns, column="quality_score")
    return scored.where(F.col("quality_score") >= KEEP_FROM).drop("quality_score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share; n_chars follows the new text."""
    cleaned = drop_boilerplate(docs)
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, queries.table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2048 token ids, with the documents that each holds."""
    return sequences(pack(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [("quality classifier", good_quality), ("line dedup", without_boilerplate),
          ("SimHash near-dedup", without_near_copies), ("benchmark decontamination", without_benchmarks),
          ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each stage's result is stored before the next reads it."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
