"""Fingerprints that add up, and their response to edits, against plain computation."""

import hashlib
import random

import pytest

from tests.llm.odd_rows import documents
from ward_analytics.llm import multiset as m


def same(a, b):
    return m.packed(a) == m.packed(b)


def test_order_free_and_incremental():
    rng = random.Random(1)
    lines = [" ".join(rng.choices(["alpha", "beta", "gamma", "d"], k=rng.randint(0, 9))).encode() for _ in range(60)]
    found = m.vectors(lines)
    shuffled = rng.sample(lines, len(lines))
    assert same(found, m.vectors(shuffled))
    assert same(m.changed(found, lines[:20], [b"new"]), m.vectors([*lines[20:], b"new"]))
    assert not same(found, m.vectors(lines[1:])) and not same(m.vectors([b"a"]), m.vectors([b"a", b"a"]))


@pytest.mark.parametrize("partitions", ["1", "4"])
def test_edits_of_odd_documents(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = documents(spark, extra=True)
        got = {r.doc_id: r for r in m.edited_likeness(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()))
    assert len(got) == len(rows)
    for (k, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        q = len(text) // 4
        edited, r = text[:len(text) - q] + following[:q], got[None if k < 0 else k]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == hashlib.sha256(m.packed(m.fingerprint(text.encode()))).hexdigest()
        assert r.edited_fingerprint == hashlib.sha256(m.packed(m.fingerprint(edited.encode()))).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_no_documents_and_one(spark):
    assert m.edited_likeness(documents(spark, [])).collect() == []
    assert m.edited_likeness(documents(spark, ["alone in here"])).first().near_next == 1.0
