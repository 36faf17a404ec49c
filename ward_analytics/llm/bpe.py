"""Byte-level BPE encoding and decoding by forced boundaries.

Two bytes that never stand side by side inside a vocabulary token always have a token
boundary between them.  A text is cut at such places; each fragment is encoded on
its own, and the token ids are concatenated.  Fragments repeat a lot, so that most of them
are encoded only once per task.

A fragment must also fall under the same pre-split rule as it does in the whole text, which
looks ahead over white space and treats an apostrophe at the start of a piece apart.  So no cut
is made after white space or before an apostrophe.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ward_analytics.llm.texts import SLICE, per_text

#: Fragments kept per task; when full, the memory starts anew.
MEMORY = 120_000
#: White space outside ASCII: texts with it are cut after ASCII characters only.
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer_json: str) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """The bytes of every ordinary token and of every added one, by id."""
    spec, byte = json.loads(tokenizer_json), byte_alphabet()
    ordinary = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    return ordinary, {a["id"]: a["content"].encode() for a in spec["added_tokens"]}


def forced_cuts(tokens) -> np.ndarray:
    """cut[a, b]: whether a fragment may end in byte a with byte b starting the next."""
    cut = np.ones((256, 256), bool)
    for t in tokens:
        cut[list(t[:-1]), list(t[1:])] = False
    cut[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = False
    cut[:, ord("'")] = False
    cut[:, 0x80:0xC0] = False  # never inside a character
    return cut


class Encoder:
    """Encodes whole texts as the tokenizer file's own library does, without added start or end."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        ordinary, added = token_bytes(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = forced_cuts(ordinary.values())
        self.added = {t: i for i, t in added.items()}
        self.at_added = re.compile(b"(" + b"|".join(map(re.escape, sorted(
            self.added, key=len, reverse=True))) + b")") if added else None
        self.known: dict[bytes, list[int]] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        b = np.frombuffer(text, np.uint8)
        cut = self.cut[b[:-1], b[1:]]
        if not text.isascii() and _WIDE_SPACE.search(text.decode()):
            cut &= b[:-1] < 0x80
        at = [0, *(np.flatnonzero(cut) + 1).tolist(), len(text)]
        return [text[i:j] for i, j in zip(at, at[1:])]

    def encode(self, text: bytes) -> np.ndarray:
        ids: list[int] = []
        for part in self.at_added.split(text) if self.at_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                pieces = self.fragments(part)
                if new := [p for p in set(pieces) if p not in self.known]:
                    if len(self.known) + len(new) > MEMORY:
                        self.known, new = {}, list(set(pieces))
                    for p, e in zip(new, self.tokenizer.encode_batch_fast(
                            [p.decode() for p in new], add_special_tokens=False)):
                        self.known[p] = e.ids
                ids.extend(chain.from_iterable(map(self.known.__getitem__, pieces)))
        return np.array(ids, np.int32)


def encode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
           ) -> DataFrame:
    """``key`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    Null and empty texts have no ids.  The string of an added token in a text gives that
    token's id.  ``tokenizer_file`` is a byte-level BPE file of the tokenizers library,
    read where the job is submitted.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    return per_text(docs, key, text, [StructField("ids", ArrayType(IntegerType()))],
                    lambda: (lambda encoder: lambda t: (encoder.encode(t),))(Encoder(spec)))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "decoded",
           ) -> DataFrame:
    """``encoded`` with the text of its token ids in ``into``; added tokens give their string.

    Null ids give an empty text, bytes that are not UTF-8 the replacement character.
    """
    import pyarrow as pa

    with open(tokenizer_file, encoding="utf-8") as f:
        ordinary, added = token_bytes(f.read())
    table = ordinary | added
    schema = StructType([*(f for f in encoded.schema if f.name != into),
                         StructField(into, StringType())])
    kept = [f.name for f in schema if f.name != into]

    def run(batches):
        of = table.__getitem__
        for b in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            texts = [b"".join(map(of, x.values.to_numpy().tolist() if x.is_valid else ())).decode("utf-8", "replace")
                     for x in b.column(ids)]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(texts, pa.string())],
                                             names=[*kept, into])

    return encoded.mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
               ) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, and SHA-256 digests of its ids and of its decoded text."""
    both = decode(encode(docs, tokenizer_file, key, text), tokenizer_file)
    return both.select(key, F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
                       .alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
