from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salestream.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top over ``nodes``, and for every node its siblings from below upwards as (before, after)."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [digest("".join(nodes[run[0]:run[-1] + 1])) for run in runs]
    return nodes[0], paths


def check(docs, levels=manifest.LEVELS):
    """Compares with trees built in plain Python; every text is changed in every second document."""
    changed = docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    got = sorted(manifest.verify_texts(changed, "received", levels).collect(), key=lambda r: (r.doc_id or -1, r.leaf))
    rows = changed.collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.lang, []).append((r.doc_id if r.doc_id is not None else -1, plain_leaf(r, r.text), plain_leaf(r, r.received)))
    order = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf, _ in sorted(parts[lang])]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    want = []
    for lang, above in zip(order, upper):
        for (doc_id, leaf, received), path in zip(sorted(parts[lang]), trees[lang][1]):
            folded = received
            for before, after in path + above:
                folded = digest(before + folded + after)
            want.append((doc_id, leaf, trees[lang][0], root, path + above, folded, folded == root))
            assert (folded == root) == (leaf == received)
    assert [(r.doc_id if r.doc_id is not None else -1, r.leaf, r.part_root, r.root, [tuple(x) for x in r.path], r.folded_root, r.verified)
            for r in got] == sorted(want, key=lambda x: x[:2])


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_equal_those_of_plain_trees(small_docs, levels):
    """With few levels a builder, the trees need several tiers of builders."""
    check(small_docs, levels)


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert manifest.verify_texts(odd_docs.withColumn("received", F.col("text")).limit(0), "received").count() == 0


def test_log_places_are_those_of_the_log():
    for leaves in (1, 2, 7, 8, 9, 63, 64, 65, 200, 513):
        levels = manifest.levels_over(leaves)
        names = [f"{i:064x}" for i in range(leaves)]
        log, nodes = manifest.append_log(names, levels), names
        for level in range(levels + 1):
            assert [log[i] for i in manifest.log_places(level, leaves, levels)] == nodes
            nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
