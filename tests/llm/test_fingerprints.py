from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salestream.llm import fingerprints as fp

SPACE = " \t\n\x0b\x0c\r"


def plain_simhash(text):
    """The definition, bit by bit."""
    for c in SPACE:
        text = (text or "").replace(c, " ")
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """doc_id -> smallest reachable doc_id, by comparing all pairs."""
    root = {i: i for i, _ in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= distance:
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i in root}


@pytest.mark.parametrize("block", [1 << 15, 3])
def test_groups_match_all_pairs(small_docs, odd_docs, block):
    docs = small_docs.select("doc_id", "text").unionByName(
        odd_docs.where("doc_id IS NOT NULL").select((F.col("doc_id") + 1_000_000).alias("doc_id"), "text"))
    rows = docs.collect()
    prints = [(r.doc_id, plain_simhash(r.text)) for r in rows]
    got = fp.group_near_copies(docs, ["doc_id"], block=block).select("*", fp.hexadecimal().alias("hex")).collect()
    assert Counter((r.doc_id, r.hex) for r in got) == Counter((i, f"{h:016x}") for i, h in prints)
    want = components(prints, 4)
    assert all(r.component_id == want[r.doc_id] for r in got)


def test_many_shingles_are_all_counted():
    text = " ".join(f"word{i % 997}" for i in range(70_000))
    assert fp.simhash(text.encode()) == plain_simhash(text)


def test_links_join_every_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, dtype=np.uint64) for _ in range(300)]
    prints = np.unique(np.array([base[i % 40] ^ flips[i] ^ flips[-i] for i in range(300)]))
    a, b = fp.near_links(prints, 4)
    assert (np.bitwise_count(a ^ b) <= 4).all() and len(a) < len(prints)
    want = components(list(enumerate(prints.tolist())), 4)
    assert len(set(want.values())) == len(prints) - len(a)


def test_one_of_each_stays(odd_docs):
    kept = fp.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id is None, r.doc_id) for r in kept.collect())
    assert (False, 0) in ids and (False, 1) not in ids  # texts without words are alike
    assert (False, 4) in ids and not {(False, 5), (False, 10), (False, 13)} & set(ids)
    assert len(ids) == len(set(ids))


def test_empty_table(odd_docs):
    assert fp.group_near_copies(odd_docs.limit(0), ["doc_id"]).count() == 0
