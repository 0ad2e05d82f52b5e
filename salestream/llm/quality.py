"""Quality scores of texts by the byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.flat_text import map_texts
from salestream.llm.quality_net import ByteConvNet, score, train
from salestream.llm.sampling import smallest_hashes

KEEP_FROM = 0.3


def fit_quality(examples: DataFrame, max_examples: int = 2000, max_bytes: int = 20_000) -> ByteConvNet:
    """Train on a bounded sample of ``examples`` (columns text, label).

    The sample is the ``max_examples`` labelled texts of at most ``max_bytes`` with the smallest
    hashes, so it is the same on every run. Without examples every text scores the same.
    """
    usable = examples.where(F.col("label").isNotNull() & (F.octet_length("text") <= max_bytes))
    rows = smallest_hashes(usable.select("text", "label"), "text", max_examples).collect()
    return train([r.text.encode() for r in rows], np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, net: ByteConvNet, keep: list[str], text: str = "text",
                  column: str = "score") -> DataFrame:
    """Columns ``keep`` and the probability that the whole text is of good quality; null counts as empty."""
    return map_texts(docs, text, keep, f"`{column}` double", lambda texts: [pa.array(score(net, texts))])
