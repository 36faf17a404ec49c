"""Collocations against counts of every phrase made in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_rows import documents
from ward_analytics.llm import collocations


def pieces(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [[w for w in re.split(r"[ \t]+", p) if w] for p in re.split(r"[.,;:!?\x0a-\x0d]", lowered)]


def plain(rows, least, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        for words in pieces(text):
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        within = {q[i:i + k]: 0 for q in known for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for q, a in known.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    within[q[i:i + k]] = max(within[q[i:i + k]], a)
        best = []
        for p, a in known.items():
            if within.get(p, 0) < a:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("shard", [200, 10_000_000])
def test_equals_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD", shard)
    rng = np.random.default_rng(3)
    words = ["The", "of", "new", "york", "city", "é", "ab", "c\x00d", "漢字"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "\r\n"]
    texts = ["".join(w + e for w, e in zip(rng.choice(words, n, p=[.3, .2, .1, .1, .1, .05, .05, .05, .05]), rng.choice(ends, n)))
             for n in rng.integers(0, 60, 90)] + ["one fixed phrase of words"] * 7
    rows = [(["en", None, "de"][i % 3], t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least, top in ((2, 2000), (5, 7)):
        assert rows_of(collocations.collocations(docs, least, top)) == plain(rows, least, top)


def test_every_phrase_of_an_index():
    rng = np.random.default_rng(1)
    ids = np.concatenate([[0], rng.integers(0, 6, 500), [0]])
    ids = collocations.without(ids, np.zeros(len(ids), bool))
    index = collocations.Index(ids, 5)
    for sides in ((0, 1, 0, 1), (1, 1, 1, 1), (0, 0, 0, 0)):
        phrases = index.words()
        for length, side in enumerate(sides, 2):
            phrases = index.grown(phrases, side)
            windows = (tuple(ids[i:i + length].tolist()) for i in range(len(ids) - length + 1))
            got = {tuple(ids[s:s + length].tolist()): n for s, n in zip(index.starts[phrases[0]], phrases[2])}
            assert got == Counter(w for w in windows if 0 not in w)


def test_odd_documents_and_no_documents(spark):
    docs = documents(spark, extra=True)
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert rows_of(collocations.collocations(docs, 2, 100)) == plain(rows, 2, 100)
    assert collocations.collocations(documents(spark, []), 2).collect() == []
