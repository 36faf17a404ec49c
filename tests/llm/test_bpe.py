"""Encoding by fragments against the tokenizers library on whole texts, and the way back."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_rows import TEXTS, documents
from ward_analytics.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    with open(path, encoding="utf-8") as f:
        return tokenizers.Tokenizer.from_file(path), bpe.Encoder(f.read())


def test_odd_texts_round_trip(spark, path):
    whole = tokenizers.Tokenizer.from_file(path)
    docs = documents(spark, extra=True).drop("ids")
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    expected = sorted((whole.encode(t or "", add_special_tokens=False).ids, t or "") for t in TEXTS)
    assert sorted((r.ids, r.decoded) for r in got) == expected


def test_empty_table(spark, path):
    assert bpe.round_trip(documents(spark, []), path).collect() == []


PIECES = st.sampled_from(["a", "b", "the", "'s", "'", "!", "..", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", " ", "　",
                          "é", "ß", "漢", "🙂", "1", "23", "<|endoftext|>", "<|", "\x1c", "́", "_", "'ll", "-", "A"])


@settings(max_examples=3000, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_fragments_encode_like_the_whole_text(both, text):
    whole, parts = both
    assert parts.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids
