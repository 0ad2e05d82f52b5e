import pytest

from salestream.llm.repeats import remove_repeats


def plain(docs):
    """Every string of 100 bytes in order of the documents; bytes under one seen before go."""
    seen, out = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def rows(frame):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect())


@pytest.mark.parametrize("bucket, crowd", [(5000, 50_000), (50, 3)])
def test_matches_the_plain_definition(spark, small_docs, bucket, crowd):
    """Next to the table, texts made up for the test: passages in new surroundings, periods, and lengths around 100."""
    base = "".join(f"passage number {i}, " for i in range(60))
    own = ["x" * 350, "ab" * 99, "é" * 120, base, "new start " + base[150:420] + " new end", base[300:400], base[300:399],
           base[:130] + "?" + base[131:260], base[500:640] + base[500:640], base + base, None, "", "z" * 100, "z" * 101]
    made = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(own)], "doc_id bigint, text string")
    docs = small_docs.select("doc_id", "text").where("length(text) < 20000").unionByName(made)
    want = plain(sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0]))
    assert sum(r[2] > 0 for r in want) > 10
    assert rows(remove_repeats(docs, bucket=bucket, crowd=crowd)) == want


def test_chunk_edges_hide_nothing(spark):
    """A long text made up for the test, twice, the second time shifted against the chunks."""
    text = " ".join(str(i * i % 99_991) for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, "shift" + text)], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got[1][0] == 0 and got[2] == (len(text), b"shift")


def test_odd_rows(odd_docs):
    got = remove_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.n_removed for r in got if r.doc_id == 4} == {0}  # the row stands twice and is one document
    assert {r.n_removed for r in got if r.doc_id in (5, 13)} == {len(next(r.kept for r in got if r.doc_id == 4))}
    assert remove_repeats(odd_docs.limit(0)).count() == 0
