"""Packing of tokenized documents into sequences of one length: concatenate and cut."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salestream.llm.staging import staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048
END = 1
LONG_SPACE = 50_000


@cache
def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE with 50k merges, from its rank file; ids fit 16 bits."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary for texts whose white space the faster encoder cannot take."""
    found = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def encoded(text: str, folder: str) -> list[int]:
    """The ids of a text, in which the names of special tokens are ordinary text."""
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return patient_encoder(folder).encode(text, add_special_tokens=False).ids
    return encoder(folder).encode_ordinary(text)


def tokenized(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, start, n, doc_id, ids): each document's ids, and how many its partition had before it.

    ids holds little-endian 16-bit numbers and ends with the end-of-document id; a null text has
    that one alone.
    """
    picked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in rows:
            for low in range(0, batch.num_rows, 500):
                own = batch.slice(low, 500)
                ids = [np.array(encoded(x or "", tokenizer_dir) + [END], "<u2") for x in own.column(1).to_pylist()]
                n = np.fromiter(map(len, ids), np.int64, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(before + np.cumsum(n) - n), pa.array(n),
                     own.column(0), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["part", "start", "n", "doc_id", "ids"])
                before += int(n.sum())

    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(batches, f"part int, start bigint, n bigint, doc_id {kind}, ids binary")


def pack(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of all documents, laid end to end and cut every ``length`` ids; only the last sequence can be short.

    One pass tokenizes and counts; the driver adds up one total for each partition, which gives
    every document its place in the whole; the second pass cuts. A document across a cut leaves
    a piece on either side. Columns: doc_id, start, length, doc_tokens, sequence_id, offset, ids
    (16-bit numbers as in ``tokenized``).
    """
    stored = staged(tokenized(docs, tokenizer_dir, doc_id, text), "tokens")
    totals = {r.part: r.total for r in stored.groupBy("part").agg(F.sum("n").alias("total")).collect()}
    before, total = {}, 0
    for part in sorted(totals):
        before[part], total = total, total + totals[part]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            part, start, n, _, ids = batch.columns
            first = np.array([before[x] for x in part.to_pylist()], np.int64) + start.to_numpy()
            n = n.to_numpy()
            pieces = (first + n - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(n)), pieces)
            sequence = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            a = np.maximum(first[row], sequence * length)
            size = np.minimum((first + n)[row], (sequence + 1) * length) - a
            skip = a - first[row]
            data = ids.to_pylist()
            cut = [data[r][2 * s:2 * (s + k)] for r, s, k in zip(row.tolist(), skip.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(3).take(pa.array(row)), *map(pa.array, (skip, size, n[row], sequence, a % length)),
                 pa.array(cut, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return stored.mapInArrow(batches, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, "
                                      "sequence_id bigint, offset bigint, ids binary")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ids_crc32, over their ids as little-endian 32-bit numbers, in place of the ids."""
    names = [c for c in pieces.columns if c != "ids"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sums = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4")) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sums, pa.int64())],
                                             names=[*names, "ids_crc32"])

    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in names)
    return pieces.mapInArrow(batches, f"{fields}, ids_crc32 bigint")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids, doc_ids): the pieces of each sequence in order, at most one sequence's ids a group."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    return whole.select("sequence_id", "n_tokens", F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)").alias("ids"),
                        F.col("parts.doc_id").alias("doc_ids"))
