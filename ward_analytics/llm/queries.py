"""The operators applied, with production parameters, to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.llm import bpe, collocations, impact_index, mixture, multiset, packing, passages, secrets, simhash, toxicity

TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Rows kept from learning: one part of ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.7 on)."""
    scored = toxicity.score(table(spark, data_dir, "documents").select("doc_id", "text"),
                            table(spark, data_dir, "labels"), ~held_out(3))
    return scored.select("doc_id", held_out(3).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible secret in the documents with its score; values only as digests."""
    found = secrets.scan(table(spark, data_dir, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id it is linked to by near ones."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that a mix of all sources takes, and where its copies stand in the training order."""
    sized = table(spark, data_dir, "documents").select("doc_id", "source", mixture.word_count("text").alias("size"))
    return mixture.training_order(mixture.mix(sized)).select(
        "doc.doc_id", "doc.size", "source_size", "target", "taken", "doc.source", "positions", "steps")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are."""
    return multiset.edited_likeness(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    vectors = table(spark, data_dir, "embeddings")
    return impact_index.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of every document that also stand in another one."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations.collocations(table(spark, data_dir, "documents"), least=100, top=2000)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as training sequences of 4096 tokens or a smaller power of two, ids as checksums."""
    packed = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=2, longest=4096)
    return packed.select("doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))
