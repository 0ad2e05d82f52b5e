import pyarrow as pa

from salestream.llm.flat_text import in_pieces


def test_work_sees_a_bounded_piece_of_a_batch():
    seen = []

    def lengths(texts):
        seen.append(sum(map(len, texts)))
        return [pa.array(texts, pa.binary()), pa.array([[len(t)] for t in texts], pa.list_(pa.int64()))]

    texts = [b"x" * (i % 7) for i in range(100)]
    same, sizes = in_pieces(lengths, limit=20)(texts)
    assert same.to_pylist() == texts and sizes.to_pylist() == [[len(t)] for t in texts]
    assert max(seen) <= 20 and len(seen) > 1
    assert [len(column) for column in in_pieces(lengths)([])] == [0, 0]
