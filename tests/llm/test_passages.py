"""Repeated passages against a search over all 51-word windows."""

import random

import numpy as np

from tests.llm.odd_rows import documents
from ward_analytics.llm import passages


def test_anchors_are_the_wide_nodes_of_the_cartesian_tree():
    rng = np.random.default_rng(1)
    for n in (5, 46, 47, 300):
        h = rng.permutation(n).astype(np.uint64)
        wide = []
        for c in range(n):
            left = max((i for i in range(c) if h[i] < h[c]), default=-1)
            right = min((i for i in range(c + 1, n) if h[i] < h[c]), default=n)
            if right - left - 1 >= 46:
                wide.append(c)
        assert passages.anchors(h, 46).tolist() == wide


def test_finds_every_repeated_passage_and_no_other(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    fresh = lambda n: [word() for _ in range(n)]
    shared = [fresh(n) for n in (51, 52, 60, 200)]
    texts = [fresh(rng.randint(0, 150)) for _ in range(20)]
    for i, p in enumerate(shared):
        for k in range(2 + i):
            texts.append(fresh(rng.randint(0, 90)) + p + fresh(rng.randint(0, 90)))
    texts += [fresh(30) + shared[0][:40] + fresh(30), ["same"] * 300, ["same"] * 90]
    rows = [" ".join(t) if i % 2 else "\n ".join(t).upper() for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    windows = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - 50):
            windows.setdefault(tuple(t[j:j + 51]), set()).add(i)
    expected = {i for w in windows.values() if len(w) > 1 for i in w}
    rows = passages.repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.class_id == r.doc_id and r.links == 0 for r in rows if not r.passages)
    got = {r.doc_id: r for r in rows if r.passages}
    assert set(got) == expected
    for i, r in got.items():
        partners = set().union(*(w for w in windows.values() if i in w))
        assert r.class_id == min(partners)
        for p in r.passages:
            piece = " " + " ".join(texts[i][p.start:p.end]) + " "
            assert any(piece in f" {' '.join(texts[k])} " for k in range(len(texts)) if k != i)


def test_finds_passages_with_changed_words(spark):
    rng = random.Random(6)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts = []
    for i in range(60):  # pairs: two words of 100 changed, or one put in; then too many changed
        passage = fresh(100)
        other = list(passage)
        for at in [(33, 66), (50,), range(5, 100, 12)][i % 3]:
            other[at:at + 1] = fresh(2 if i % 3 == 1 else 1)
        texts += [fresh(40) + passage + fresh(20), fresh(10) + other + fresh(50)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    for i in range(0, 120, 2):
        near = i // 2 % 3 < 2
        assert [got[i].class_id, got[i + 1].class_id] == [i, i if near else i + 1]
        if near:
            assert all(40 <= p.start < p.end <= 140 for p in got[i].passages)
            assert max(p.end - p.start for p in got[i].passages) >= 50


def test_passages_that_differ_beside_a_common_part(spark):
    found = 0
    for seed in range(3):
        rng = random.Random(seed)
        fresh = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
        common, texts = fresh(40), []
        for i in range(40):  # each pair shares 56 words, 40 of them with all others
            left, right = fresh(i % 17), fresh(16 - i % 17)
            texts += [fresh(rng.randint(0, 90)) + left + common + right + fresh(rng.randint(0, 90)) for _ in range(2)]
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        found += sum(r.links > 0 for r in passages.repeated_passages(docs).collect())
    assert found >= 0.95 * 240


def test_work_does_not_grow_with_the_square_of_a_group():
    n = 3000
    rows = [np.r_[np.zeros(n, np.int64), 1, 1], np.zeros(n + 2, np.int64), np.arange(n + 2), np.arange(n + 2)]
    whole, cut = ([np.concatenate(x) for x in zip(*passages.neighbours(
        [[r[i:i + size] for r in rows] for i in range(0, n + 2, size)]))] for size in (n + 2, 70))
    assert all((x == y).all() for x, y in zip(whole, cut))
    assert whole[0].tolist() == [*range(1, n), n + 1]
    key, _, doc, _ = passages.gathered(*(r[:n] for r in rows))
    assert sorted(np.unique(key, return_counts=True)[1]) == [1] + [2] * (n - 1)
    assert set(doc) == set(range(n))


def test_odd_documents(spark):
    docs = documents(spark, extra=True)
    rows = passages.repeated_passages(docs).collect()
    assert len(rows) == docs.count() and not any(r.passages for r in rows)
    assert passages.repeated_passages(documents(spark, [])).collect() == []
