"""Fingerprints and near links against brute force over all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_rows import documents
from ward_analytics.llm import simhash

xxhash = pytest.importorskip("xxhash")


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_of_odd_texts(spark):
    docs = documents(spark, extra=True)
    expected = sorted((str(r.doc_id), plain_fingerprint(r.text)) for r in docs.collect())
    assert sorted((str(r.doc_id), r.fp % 2**64) for r in simhash.fingerprints(docs).collect()) == expected


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 4), st.integers(2, 400))
def test_index_finds_every_near_pair(seed, max_bits, n):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**64, 1 + n // 20, np.uint64)
    x = centres[rng.integers(0, len(centres), n)]
    for _ in range(3):
        x = x ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    x = np.unique(x)
    x = x[np.argsort(simhash.gray_rank(x), kind="stable")]
    found = [(int(i), int(j)) for a, b in simhash.near_pairs(x, max_bits) for i, j in zip(a, b)]
    i, j = np.triu_indices(len(x), 1)
    near = np.bitwise_count(x[i] ^ x[j]) <= max_bits
    assert sorted(found) == list(zip(i[near].tolist(), j[near].tolist()))


def test_gray_rank_inverts_the_gray_code():
    rank = np.arange(1000, dtype=np.uint64)
    assert (simhash.gray_rank(rank ^ (rank >> np.uint64(1))) == rank).all()


@pytest.mark.parametrize("part_rows", [4, 1 << 18])
def test_components_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = np.random.default_rng(5)
    fps = [int(x) for x in rng.integers(0, 2**63, 12)]
    chain = [fps[0] ^ ((1 << 2 * i) - 1) for i in range(9)]  # each two bits from the one before
    values = [*fps, *chain, *chain, *[fps[3] ^ (1 << 40)] * 5, fps[5] ^ 0b111]
    rows = [(100 - i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    parent = {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, x in rows:
        for b, y in rows:
            if ((x ^ y) % 2**64).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    expected = {(x, root(i)) for i, x in rows}
    got = simhash.link_fingerprints(spark.createDataFrame([*rows, (None, 1)], "doc_id long, fp long"))
    assert {tuple(r) for r in got.collect()} == expected


def test_odd_documents_and_no_documents(spark):
    got = simhash.near_duplicates(documents(spark)).collect()
    component = {r.doc_id: r.component_id for r in got}
    assert len(got) == 15 and component[None] is None
    assert component[1] == component[2] == 0 and component[6] == component[5] == 4 and component[14] == 13
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
