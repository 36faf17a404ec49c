"""From raw documents to token ids for training, in stages that are each written as Parquet.

Toxic documents go, one document of each near-duplicate group stays, secrets are replaced,
the sources are mixed to their target weights in training order, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.llm import bpe, mixture, queries, secrets, simhash, toxicity
from ward_analytics.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity stays below the limit."""
    scored = toxicity.score(docs, queries.table(spark, data_dir, "labels"), ~queries.held_out(3))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near fingerprints; those without an id stay.

    Rows that repeat an id are told apart by their text: equal ones leave one, others are documents of their own.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    marked = stored(simhash.fingerprints(docs.select(F.struct("doc_id", text.alias("hash")).alias("doc"), "text"), shingle=3, key="doc"), "pipeline")
    groups = simhash.link_fingerprints(marked.select("doc.doc_id", "fp"), max_bits=2)
    others = stored(marked.join(groups, "fp").where("component_id <> doc.doc_id")
                    .select(F.col("doc.doc_id").alias("_other"), F.col("doc.hash").alias("_hash")).distinct(), "pipeline")
    kept = docs.join(others, (F.col("doc_id") == F.col("_other")) & (text == F.col("_hash")), "left_anti")
    same = Window.partitionBy("doc_id", text).orderBy("text")
    return kept.withColumn("_row", F.row_number().over(same)).where("doc_id is null or _row = 1").drop("_row")


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, found secrets replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training order: each document as often as the mix of its source takes it."""
    return mixture.curriculum(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, ids (the token ids of the whole text), part and row; sorted by the last two they are in training order.

    ``docs`` are read from files written in that order, from which part and row are taken.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = docs.select(F.struct("doc_id", part.alias("part"), F.col("_metadata.row_index").alias("row")).alias("doc"), "text")
    return bpe.encode(placed, queries.tokenizer_file(), key="doc").select("doc.doc_id", "ids", "doc.part", "doc.row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", replace_secrets),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
