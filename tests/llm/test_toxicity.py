"""The network's gradients, its held-out accuracy, and odd documents.  The insults are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents
from ward_analytics.llm import toxicity


def made_up(n, seed):
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tu", "mel", "san", "dor", "fi"]
    texts, labels = [], []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 90))]
        bad = rng.random() < 0.4
        if bad:
            words[rng.randrange(len(words))] = "Grobnik" + rng.choice(["", "en", "ulo,", "ast."])
        texts.append(" ".join(words))
        labels.append(float(bad))
    return texts, np.array(labels)


def test_learns_inflected_words_from_labelled_texts():
    net = toxicity.train(*made_up(900, 1))
    texts, labels = made_up(400, 2)
    score = net.score(texts, toxicity.WordInputs())
    assert ((score >= 0.7) == labels).mean() > 0.98
    late = " ".join(["bako"] * 3000 + ["grobniken"] + ["ritu"] * 10)
    assert net.score([late, "bako " * 3000, ""], toxicity.WordInputs()).round().tolist() == [1, 0, 0]


def test_reads_long_runs_to_their_end():
    net = toxicity.train(*made_up(900, 1))
    long = "bakoritumelsandorfi"
    texts = [long * 5 + "/Grobnik", "bako-ritu-melsan_dorfi_Grobnik", long * 5, "bako-ritu-melsan_dorfi_ritu", long + "grobniken"]
    score = net.score(texts, toxicity.WordInputs())
    assert (score[:4] > 0.5).tolist() == [True, True, False, False] and score[4] > score[2]
    run = "".join(chr(0x4E00 + i) for i in range(300))
    cut = toxicity.pieces(run)
    assert all(any(run[i:i + 3] in p for p in cut) for i in range(298))
    word, _ = toxicity.spelled(["abcdefghijklmnop", "abcdefghijklmnoq"])
    assert word[0] != word[1]


def test_gradients_match_finite_differences():
    net, rng = toxicity.Network(3), np.random.default_rng(0)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x = rng.standard_normal((5, 4, toxicity.INPUTS))
    d = rng.standard_normal(4)

    def total():
        return d @ net.forward(*(x @ net.p[f"W{k}"] + net.p[f"b{k}"] for k in (0, 1)))

    keep = {}
    net.forward(*(x @ net.p[f"W{k}"] + net.p[f"b{k}"] for k in (0, 1)), keep)
    grads, d_x = net.gradients(x, keep, d)
    for array, grad in [(x, d_x), *((net.p[k], g) for k, g in grads.items())]:
        for at in [tuple(rng.integers(0, n) for n in array.shape) for _ in range(4)]:
            old = array[at]
            array[at] = old + 1e-3
            up = total()
            array[at] = old - 1e-3
            down = total()
            array[at] = old
            assert abs((up - down) / 2e-3 - np.asarray(grad)[at]) < 1e-3


def test_learns_from_long_texts(spark):
    texts, labels = made_up(300, 1)
    texts = [" ".join(["start", t, *["bako ritu"] * 600, t, "end"]) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)], "doc_id long, toxic int")
    sample, toxic = toxicity.labelled_sample(docs, known, F.lit(True), "doc_id", "text")
    assert len(sample) == 300 and toxic.sum() == labels.sum()
    assert all(t.startswith("start ") and t.endswith(" end") and len(t.split()) <= 768 for t in sample)


def test_odd_documents_keep_rows_and_columns(spark):
    docs = documents(spark, extra=True)
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, None), (99, 1)], "doc_id long, toxic int")
    out = toxicity.score(docs, labels, F.lit(True))
    assert out.columns == [*docs.columns, "toxicity"]
    rows = out.collect()
    assert len(rows) == docs.count() and all(0 <= r.toxicity <= 1 for r in rows)
    assert toxicity.score(documents(spark, []), labels, F.lit(True)).collect() == []
