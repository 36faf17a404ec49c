"""Stages of the way from documents to token ids, alone and together."""

import json
import os

import pytest

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.odd_rows import documents
from ward_analytics.llm import mixture

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"other{i}" for i in range(80))
    rows = [(1, text), (1, text), (1, "a text of its own"), (2, text), (2, "this stays too"), (3, other), (None, text), (None, text)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, text), (0, text), (1, text), (1, "a text of its own"), (2, "this stays too"), (3, other)])


def test_secrets_are_replaced_and_lengths_kept_right(spark):
    docs = documents(spark, ['token = "9f8c1d2e3b4a5968770f1e2d3c4b5a6978877665"', "plain", None])  # a made-up token
    out = {r.doc_id: r for r in corpus_pipeline.replace_secrets(spark, docs, "").collect()}
    assert out[0].text == 'token = "[secret]"' and out[0].n_chars == len(out[0].text) and out[1].text == "plain"


@needs_tokenizer
def test_ids_come_with_the_training_order(spark, tmp_dir):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 7), "en", f"s{i % 3}", 0) for i in range(300)],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_dir}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_dir}/mixed"), "").sort("part", "row").collect()
    assert [r.doc_id for r in encoded] == [r.doc_id for r in mixture.curriculum(docs).collect()]


@needs_tokenizer
def test_the_whole_way(spark):
    folder = f"{data_root()}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * n < out.select("doc_id").distinct().count() <= n and out.where("ids is null").count() == 0
    end = json.load(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))["model"]["vocab"]
    assert out.selectExpr("max(array_max(ids))").first()[0] <= len(end)
