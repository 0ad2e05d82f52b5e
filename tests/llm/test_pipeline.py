import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from salestream.llm.decontamination import benchmark_hits
from salestream.llm.fingerprints import group_near_copies
from salestream.llm.staging import staged


def test_each_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after.append(staged(stage(spark, after[-1], folder), "stage"))
        assert after[-1].columns == docs.columns, name
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = after[1].join(labels, "doc_id").groupBy("quality").count().collect()
    clean = labels.where("quality = 1").join(docs, "doc_id").count()
    assert {r.quality: r["count"] for r in kept}.get(1, 0) >= 0.98 * clean
    assert {r.quality: r["count"] for r in kept}.get(0, 0) <= 0.05 * clean
    assert after[2].count() == after[1].count()
    groups = group_near_copies(after[3], ["doc_id"])
    assert after[3].count() == groups.select("component").distinct().count()
    assert after[3].count() == group_near_copies(after[2], ["doc_id"]).select("component").distinct().count()
    bench = spark.read.parquet(f"{folder}/benchmark.parquet")
    hit = benchmark_hits(after[3], bench, ["doc_id"]).where("size(spans) > 0").select("doc_id")
    assert hit.count() > 0 and after[4].count() == after[3].count() - hit.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, after[4], folder)
    ids = packed.select(F.explode("doc_ids").alias("doc_id")).distinct()
    assert ids.count() == after[4].count() and packed.where("n_tokens < 2048").count() <= 1
