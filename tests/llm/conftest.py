import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, ties, repeated rows and columns of their own."""
    words = [f"w{i}" for i in range(400)]
    article = " ".join(words[:120])
    near = " ".join(words[:60] + ["other"] + words[61:120])
    texts = [None, "", "  \n\t", "One", article, article, near, "Ünïcode ÉCOLE straße 東京 emoji 🙂 " * 3, " ".join(words) * 40,
             "short text here", article.upper(), "a b c d e f g h i j k l m", "x" * 5000, article]
    rows = [(i if i != 9 else None, t, "en" if i % 3 else None, f"s{i % 4}" if i != 5 else None, 7, "kept") for i, t in
            enumerate(texts)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
