"""The best k of every query against all inner products."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ward_analytics.llm import impact_index as ix

SCHEMA = "vec_id long, embedding array<float>, score int, id string"


@settings(max_examples=80, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 900), st.integers(1, 24), st.integers(1, 7), st.integers(1, 300))
def test_search_is_exact(seed, n, width, k, spread):
    rng = np.random.default_rng(seed)
    x, ids = rng.integers(-spread, spread + 1, (n, width)), rng.permutation(3 * n)[:n]
    shard = ix.Shard(ids, x)
    for i in rng.integers(0, n, 4):
        score = x @ x[i]
        others = np.delete(np.arange(n), i)
        expected = others[np.lexsort((ids[others], -score[others]))][:k]
        rows, got = shard.search(x[i], k, int(ids[i]))
        assert shard.ids[rows].tolist() == ids[expected].tolist() and got.tolist() == score[expected].tolist()


@pytest.mark.parametrize("size", [12_800, 2_000_000])
def test_search_is_exact_for_large_components(size):
    rng = np.random.default_rng(5)
    x = rng.integers(-size, size + 1, (3000, 64))
    x[:40] = size - rng.integers(0, size // 50, (40, 64))  # near each other, with the largest products
    shard = ix.Shard(np.arange(3000), x)
    for i in (0, 7, 100):
        score = x @ x[i]
        score[i] = -2**62
        rows, got = shard.search(x[i], 5, i)
        assert rows.tolist() == np.argsort(-score, kind="stable")[:5].tolist() and got.tolist() == score[rows].tolist()


@pytest.mark.parametrize("size", [7, 16_384])
def test_shards_blocks_and_odd_vectors(spark, monkeypatch, size):
    monkeypatch.setattr(ix, "SHARD", size)
    monkeypatch.setattr(ix, "SEARCHES", size % 100)
    rng = np.random.default_rng(3)
    good = [(i, [float(v) for v in rng.standard_normal(6).astype(np.float32)]) for i in range(60)]
    good += [(100 + i, good[0][1]) for i in range(9)]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (210, []), (None, good[1][1])]
    good.append((77, [1e8, *[0.0] * 5]))
    table = spark.createDataFrame([(i, v, None, None) for i, v in good + odd], SCHEMA)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in ix.top_k(table, table.where("vec_id % 10 = 0")).collect()}
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in good}
    expected = {}
    for q in (i for i in x if i % 10 == 0):
        ranked = sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:5]
        expected |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(ranked)}
    assert got == expected


def test_an_index_is_sent_once_and_large_ones_are_cut(monkeypatch):
    """Queries come to a shard as they are read; a task never holds them all, nor more than a shard's vectors unbuilt."""
    monkeypatch.setattr(ix, "SHARD", 20)
    rng, sizes = np.random.default_rng(4), []
    x = rng.integers(-90, 90, (100, 8))

    class Seen(ix.Shard):
        def __init__(self, ids, vectors):
            sizes.append(len(ids))
            super().__init__(ids, vectors)

    monkeypatch.setattr(ix, "Shard", Seen)

    def rows(asks, first, last):
        return pa.RecordBatch.from_arrays([pa.array([8] * (last - first), pa.int32()), pa.array([asks] * (last - first)),
                                           pa.array(range(first, last)), pa.array(x[first:last].tolist())], names=["width", "asks", "id", "x"])

    read = []

    def batches():
        for part in [(False, i, i + 10) for i in range(0, 100, 10)] + [(True, i, i + 5) for i in range(0, 20, 5)]:
            read.append(part)
            yield rows(*part)

    answers = ix._search(batches(), 3)
    first = next(answers)
    assert len(read) == 11 and sum(sizes) == 100 and max(sizes) <= 50
    found = first.to_pylist() + [r for b in answers for r in b.to_pylist()]
    for q in range(20):
        score = x @ x[q]
        best = sorted((-int(score[i]), i) for i in range(100) if i != q)[:3]
        assert sorted((-r["score"], r["id"]) for r in found if r["query_id"] == q)[:3] == best


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ix.top_k(empty, empty).collect() == []
