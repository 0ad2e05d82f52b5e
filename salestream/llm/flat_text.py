"""Arrow batches of texts as one flat byte array, so that numpy handles many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 22


def utf8_list(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null counts as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_groups(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of texts with about ``limit`` bytes; one longer text makes a range of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def in_pieces(work: Callable[[list[bytes]], list[pa.Array]],
              limit: int = PIECE_BYTES) -> Callable[[list[bytes]], list[pa.Array]]:
    """``work`` done for about ``limit`` bytes of text at a time, so that its Python objects never cover a whole batch."""
    def each(texts: list[bytes]) -> list[pa.Array]:
        ranges = list(text_groups(texts, limit)) or [(0, 0)]
        return [pa.concat_arrays(column) for column in zip(*(work(texts[a:b]) for a, b in ranges))]

    return each


def joined(texts: list[bytes], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with ``gap`` zero bytes before and after each; every text's start and length."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    pad = bytes(gap)
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    return data, np.cumsum(lengths + gap) - lengths, lengths


def map_texts(rows: DataFrame, text: str, keep: list[str], fields: str,
              work: Callable[[list[bytes]], list[pa.Array]]) -> DataFrame:
    """Columns ``keep`` of ``rows``, then the columns ``fields`` that ``work`` makes from the texts of a batch.

    A kept column with the name of a new one is left out.
    """
    new = StructType.fromDDL(fields)
    keep = [name for name in keep if name not in new.names]
    picked = rows.select(*(F.col(f"`{name}`") for name in keep), F.col(f"`{text}`").cast("string").alias("text to read"))
    schema = StructType(picked.schema.fields[:-1] + new.fields)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = part.columns
            yield pa.RecordBatch.from_arrays(columns[:-1] + work(utf8_list(columns[-1])), names=schema.names)

    return picked.mapInArrow(batches, schema)
