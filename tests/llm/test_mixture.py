"""Targets against a plain water-filling loop, taken words, positions and the order of training."""

import random

import pytest

from tests.llm.odd_rows import documents
from ward_analytics.llm import mixture, queries


def plain_targets(sizes, weights, most=3):
    """Share by weight; full sources stop, and the rest share anew."""
    total, full, target = sum(sizes.values()), set(), {}
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        full |= over


def table(spark, sizes_of):
    rows = [(i, source, size) for i, (source, size) in enumerate(sizes_of)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    per = {s: rng.choice([3, 40, 400]) for s in [None, "", "B", "a", "é", "z"]}
    rows = [(s, rng.randint(0, 60)) for s, n in per.items() for _ in range(n)]
    rng.shuffle(rows)
    sizes = {s: sum(w for t, w in rows if t == s) for s in per}
    order = sorted((s for s in per if s is not None)) + [None]
    expected = plain_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    got = mixture.mix(table(spark, rows)).select("doc.*", "target", "taken", "positions").collect()
    assert len(got) == len(rows)
    for s in per:
        mine = [r for r in got if r.source == s]
        assert mine[0].target == pytest.approx(expected[s])
        assert abs(sum(r.taken for r in mine) - expected[s]) <= 30.5  # half the largest document
    for r in got:
        assert r.taken <= 3 * r.size and len(r.positions) * r.size == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
    assert sorted(map(tuple, got), key=repr) == sorted(
        map(tuple, mixture.mix(table(spark, rows)).select("doc.*", "target", "taken", "positions").collect()), key=repr)


def test_weights_change_over_time(spark):
    """The growing source holds less than its mean share of the first half, the shrinking one more."""
    got = mixture.mix(table(spark, [("a", 10)] * 300 + [("b", 10)] * 600)).select("doc.source", "positions").collect()
    early = {s: sum(p < 0.5 for r in got if r.source == s for p in r.positions) / sum(
        len(r.positions) for r in got if r.source == s) for s in "ab"}
    assert early["a"] == pytest.approx(0.625, abs=0.02) and early["b"] == pytest.approx(0.375, abs=0.02)


def test_curriculum_keeps_columns_and_repeats(spark):
    docs = documents(spark, extra=True)
    out = mixture.curriculum(docs)
    assert out.columns == docs.columns
    known = {(r.doc_id, r.text) for r in docs.collect()}
    assert {(r.doc_id, r.text) for r in out.collect()} <= known
    assert mixture.curriculum(documents(spark, [])).collect() == []


def test_only_empty_texts_give_an_empty_mix(spark):
    assert mixture.curriculum(documents(spark, ["", None, " "])).collect() == []


def test_mixture_of_a_folder_gives_the_training_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixture, "BUCKET_ROWS", 50)
    rng = random.Random(3)
    texts = [None, "", *("word " * rng.randint(0, 40) for _ in range(300))]
    rows = [(i, t, rng.choice(["a", "b", "c", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.source_mixture(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert all(len(r.steps) == len(r.positions) for r in got)
    order = sorted((step, position) for r in got for step, position in zip(r.steps, r.positions))
    assert [step for step, _ in order] == list(range(len(order)))
    assert order == sorted(order, key=lambda x: x[1])
