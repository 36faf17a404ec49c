"""Packed sequences against the tokenizers library on whole texts."""

import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.llm.odd_rows import TEXTS, documents
from ward_analytics.llm import packing

tokenizers = pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR has no such file")

ODD = ["it's IT'S 'll'd", "ä H̱ İ İ ẞ ΑΣ ΑΣ.", "x\x0by\x1cz\x85w v　u", " ́a b́", "<|ENDOFTEXT|> <|endoftext|>a <| |>",
       "1234,5.6%", "각 한글", "a\x00b", "é" * 50]


def plain(texts):
    t = tokenizers.Tokenizer.from_file(FILE)
    return [e.ids + [2] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def rebuilt(packed):
    """Ids by key, after checking that pieces are powers of two without gaps."""
    docs = {}
    for r in sorted(packed.collect(), key=lambda r: (str(r[0]), r.start)):
        ids = docs.setdefault(r[0], [])
        assert r.start == len(ids) and r.length == len(r.ids) and r.length & (r.length - 1) == 0
        ids += r.ids
        assert len(ids) <= r.doc_tokens
    return docs


@pytest.mark.parametrize("memory", [500, packing.MEMORY])
def test_same_ids_as_the_library(spark, monkeypatch, memory):
    monkeypatch.setattr(packing, "MEMORY", memory)
    encoder = packing.WordEncoder(open(FILE).read())
    texts = [x for x in [*ODD, *TEXTS, *ODD] if x]
    texts += [r.text for r in spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").select("text").collect()]
    assert [np.frombuffer(encoder.encode(x.encode()), "<u4").tolist() + [2] for x in texts] == plain(texts)


@pytest.mark.parametrize("longest", [2, 64, 4096])
def test_documents_come_back_from_their_sequences(spark, longest):
    texts = [*ODD, None, "", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    packed = packing.pack(docs, FILE, end=2, longest=longest)
    assert rebuilt(packed) == dict(enumerate(plain(texts)))
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and max(r.length for r in rows) == longest


def test_a_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(documents(spark), FILE, end=2, longest=1000)


def test_odd_documents_and_no_documents(spark, tmp_dir):
    packed = packing.pack(documents(spark, extra=True), FILE, end=2)
    assert packed.where("start = 0").count() == len(TEXTS)
    packing.save_buckets(packed, f"{tmp_dir}/buckets")
    again = spark.read.parquet(f"{tmp_dir}/buckets")
    assert again.count() == packed.count() and again.where("size(ids) <> length").count() == 0
    assert packing.pack(documents(spark, []), FILE, end=2).collect() == []
