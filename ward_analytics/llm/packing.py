"""Packing documents for training by powers of two: no padding, and no sequence crosses documents.

A document's token ids are cut into pieces whose lengths are powers of two, the longest first: as many
pieces of the full length as fit, then one for each bit of the rest.  A piece is a sequence of its own.
Sequences of equal length form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ward_analytics.llm.bpe import byte_alphabet
from ward_analytics.llm.texts import SLICE, whole

#: Words kept with their ids by a task, and the most bytes in one of them.
MEMORY, LONG_WORD = 600_000, 64
#: Words of ASCII and Western European letters in lower case, and how the tokenizer's pattern splits them.
_PLAIN = re.compile("[!-~ß-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordEncoder(dict):
    """Ids of whole texts for a byte-level tokenizer that ignores case and white space.

    Words are cut at ASCII white space, which no token and no normalization crosses.  The encoder holds the ids of
    the words it has met, as bytes, since most words come again.  Parts of plain words go to the tokenizer's model at
    once, all other words through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.shown = {b: c for c, b in byte_alphabet().items()}
        ids = self.tokenizer.get_vocab(with_added_tokens=True).values()
        self.packed = {i: i.to_bytes(4, "little") for i in ids}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if _PLAIN.fullmatch(lowered) and "<|" not in text:
            ids = [t.id for part in _PARTS.findall(lowered) for t in self.model.tokenize(
                part if part.isascii() else part.encode().decode("latin-1").translate(self.shown))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = b"".join([self.packed[i] for i in ids])
        if len(word) <= LONG_WORD:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text``, each as a little-endian unsigned number of 32 bits."""
        if len(self) > MEMORY:
            self.clear()
        # added tokens such as <|endoftext|> keep their case, and so do letters that accents may follow
        words = (text.lower() if text.isascii() and b"<|" not in text else text).split()
        return b"".join(map(self.__getitem__, words))


def pieces(n: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of ``n`` tokens as pieces: the document of each piece, and its length."""
    bits = 1 << np.arange(longest.bit_length() - 2, -1, -1)
    counts = np.column_stack([n // longest, (n[:, None] & bits) > 0]).astype(np.int64)
    lengths = np.tile(np.append(longest, bits), len(n))
    return np.repeat(np.repeat(np.arange(len(n)), len(bits) + 1), counts.ravel()), np.repeat(lengths, counts.ravel())


def pack(docs: DataFrame, tokenizer_file: str, end: int, longest: int = 4096, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every document as sequences whose lengths are powers of two up to ``longest``.

    Returns ``key``, start (the document's tokens before the piece), length, ids, doc_tokens and sequence_id.
    A document is its text's ids, then ``end``; null and empty texts are that one token.  ``tokenizer_file`` is
    a file of the tokenizers library for a byte-level tokenizer that ignores case and white space.  Repeated rows and null keys each
    have their own sequences.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    schema = StructType([StructField(key, docs.schema[key].dataType), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", ArrayType(IntegerType())),
                         StructField("doc_tokens", LongType())])
    arrow, last = to_arrow_schema(schema), np.array([end], "<u4").tobytes()

    def run(batches):
        encoder = WordEncoder(spec)
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            encoded = [encoder.encode(t.as_py()) + last for t in batch.column(1)]
            n = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            doc, length = pieces(n, longest)
            offsets = np.concatenate([[0], length.cumsum()])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)).cast(arrow.field(0).type),
                 pa.array(offsets[:-1] - (n.cumsum() - n)[doc]), pa.array(length),
                 ids.cast(arrow.field(3).type), pa.array(n[doc])], schema=arrow)

    return (docs.select(F.col(key), whole(text).cast("binary").alias("_text")).mapInArrow(run, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def save_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to a new folder, those of each length in a folder ``length=...`` of their own."""
    packed.write.partitionBy("length").parquet(path)


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of ids as little-endian unsigned numbers of 32 bits."""
    return ids.map(lambda a: crc32(np.ascontiguousarray(a, "<i4")))
