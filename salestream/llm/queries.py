"""Queries over stored tables: each takes (spark, tables_dir) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.llm import boilerplate, decontamination, fingerprints, packing, quality, quality_rules
from salestream.llm.hidden_markov import score_texts
from salestream.llm.language_model import fit_languages, predict_language
from salestream.llm.page_text import extract_pages
from salestream.llm.repeats import remove_repeats
from salestream.llm.sampling import smallest_hashes
from salestream.llm.vectors import link_vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(parts: int) -> Column:
    """Deals documents into folds by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near copies."""
    found = fingerprints.group_near_copies(table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc_id", fingerprints.hexadecimal().alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048, with a checksum of each piece."""
    docs = table(spark, tables_dir, "documents")
    return packing.with_checksums(packing.pack(docs, os.environ["TOKENIZER_DIR"]))


def fitted_quality(spark: SparkSession, tables_dir: str, max_labels: int = 3000) -> quality.ByteConvNet:
    """The quality network, trained on at most ``max_labels`` labelled documents outside the held-out fold."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    chosen = smallest_hashes(labels.where((remainder(5) != 0) & F.col("label").isNotNull()), "doc_id", max_labels)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.fit_quality(docs.join(F.broadcast(chosen), "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being of good quality."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(remainder(5) == 0, F.lit(False)))
    scored = quality.score_quality(docs, fitted_quality(spark, tables_dir), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    hits = decontamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                                          ["doc_id"])
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                       F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(remainder(4) != 2))
    docs = docs.withColumn("held_out", F.coalesce(remainder(4) == 2, F.lit(False)))
    return predict_language(docs, model, ["doc_id", "held_out"])


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return boilerplate.drop_boilerplate(table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, tables_dir, "pages"), ["page_id", "url"])


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near copies and the smallest vec_id of their group, which is the one kept."""
    found = link_vectors(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def repeat_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stood earlier in the corpus, and a digest of what is left."""
    rest = remove_repeats(table(spark, tables_dir, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by single words and by a hidden Markov model."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(remainder(5) == 1, F.lit(False)))
    return score_texts(docs, "held_out", ["doc_id"])


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it; cutoffs are proven on the labelled documents."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.judge_documents(table(spark, tables_dir, "documents"), labels)
    return judged.select("doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept")
