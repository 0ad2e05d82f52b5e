import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from salestream.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_cover_every_id_once(odd_docs, small_docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = small_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 1000000 doc_id", "text"))
    want = defaultdict(list)
    for r in docs.collect():
        want[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    pieces = packing.pack(docs, FOLDER)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    end = (0, 0)
    for r in rows:
        assert (r.sequence_id, r.offset) == end
        end = (r.sequence_id, r.offset + r.length) if r.offset + r.length < 2048 else (r.sequence_id + 1, 0)
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.length
        assert any(ids == own[r.start:r.start + r.length] and r.doc_tokens == len(own) for own in want[r.doc_id])
    assert sum(r.length for r in rows) == sum(len(own) for all_of in want.values() for own in all_of)
    sums = packing.with_checksums(pieces).collect()
    by_place = {(r.sequence_id, r.offset): r.ids_crc32 for r in sums}
    assert all(by_place[r.sequence_id, r.offset] == zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4")) for r in rows)


def test_sequences_hold_the_pieces_in_order(small_docs):
    pieces = packing.pack(small_docs, FOLDER, length=256)
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [r.n_tokens for r in whole[:-1]] == [256] * (len(whole) - 1)
    joined = b"".join(r.ids for r in whole)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    assert joined == b"".join(r.ids for r in rows)


def test_token_ids_equal_the_tokenizer_file():
    """Odd strings made up for the test."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in ("<|endoftext|> a", "  x  \n\n y\r\n", "don't CAN'T 12345 ١٢٣", "🙂👨‍👩‍👧", "a" * 3000, " " * 3000,
                 "\x00\x01", "é́ß东京 ñ", "​﻿", "____--==!!??"):
        assert packing.encoder(FOLDER).encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_very_long_white_space():
    """Texts made up for the test; a million spaces are more than the faster encoder can take."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 60_000 + "<|endoftext|>", " " * (packing.LONG_SPACE - 1) + "x"):
        tokenizer.encode_special_tokens = True
        assert packing.encoded(text, FOLDER) == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(odd_docs):
    assert packing.pack(odd_docs.limit(0), FOLDER).count() == 0
