import numpy as np

from salestream.llm.vectors import link_vectors, near_in_cell, unit


def brute(ids, vectors, limit=0.95):
    """Links and smallest reachable ids by comparing all pairs."""
    good = [i for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in good:
        for j in good:
            a, b = np.array(vectors[i], float), np.array(vectors[j], float)
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= limit:
                links[ids[i]] += 1
                x, y = top(ids[i]), top(ids[j])
                root[max(x, y)] = min(x, y)
    return {i: (links[i], top(i)) for i in ids}


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(25, 16))
    vectors = [list(map(float, base[i % 25] + rng.normal(size=16) * 0.12)) for i in range(150)]
    vectors += [vectors[3]] * 20 + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.1]]
    ids = list(range(1000, 1000 + len(vectors)))
    frame = spark.createDataFrame(list(zip(ids, vectors)), "vec_id bigint, embedding array<double>")
    want = brute(ids, vectors)
    for block in (1 << 14, 20):
        got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(frame, reach=1e9, block=block).collect()}
        assert got == want
    near = link_vectors(frame).collect()
    assert sum(r.n_links for r in near) >= 0.97 * sum(n for n, _ in want.values())
    assert all(r.n_links <= want[r.vec_id][0] for r in near)


def test_recall_on_the_table(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = frame.collect()
    x = np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.95).sum() - len(x)
    assert 0.98 * want <= link_vectors(frame).groupBy().sum("n_links").first()[0] <= want


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


class Counted(np.ndarray):
    """Counts the pairs of vectors that are multiplied with each other."""

    pairs = 0

    def __matmul__(self, other):
        product = np.asarray(self) @ np.asarray(other)
        if self.dtype == float:
            Counted.pairs += product.size
        return product


def test_visitors_of_a_cell_are_not_compared_with_each_other():
    rng = np.random.default_rng(2)
    x = unit([v.tobytes() for v in np.repeat(rng.normal(size=(100, 16)), 6, axis=0) + rng.normal(size=(600, 16)) * 0.1])
    home, weight, block = rng.random(600) < 0.1, rng.integers(1, 4, 600), rng.integers(0, 2, 600)
    near = (x @ x.T >= 0.95) & (home[:, None] | home) & ~np.eye(600, dtype=bool)
    for blocks, counted in ((0 * block, near), (block, near & (block[:, None] != block))):
        Counted.pairs = 0
        links, a, b = near_in_cell(x.view(Counted), home, weight, blocks, 0.95)
        assert links.tolist() == (counted @ weight).tolist() and near[a, b].all()
        assert {*a.tolist(), *b.tolist()} == {*np.flatnonzero(near.any(axis=1)).tolist()}
        assert Counted.pairs < 0.3 * 600 ** 2
    links, a, b = near_in_cell(x, np.zeros(600, bool), weight, block, 0.95)
    assert not links.any() and not len(a) and not len(b)
