"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (line) hashes to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo powers of two.  So the order of paragraphs does not
matter, and inserting or deleting some only adds or subtracts their vectors.  The first lanes
are uniform modulo 2**16 and decide on equality.  The others, modulo 2**32, count the
paragraph's byte sequences with random signs, so that the angle between two fingerprints
shows how much the texts have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from ward_analytics.llm.texts import per_text, whole

EQUAL_LANES, LIKE_LANES, GRAM = 256, 512, 6


def vectors(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The summed vectors of some paragraphs: lanes for equality and for likeness."""
    equal = np.frombuffer(b"".join(hashlib.shake_128(p).digest(2 * EQUAL_LANES) for p in paragraphs), "<u2")
    equal = equal.reshape(-1, EQUAL_LANES).sum(0, dtype=np.uint16)
    text = b"\n".join(p.ljust(GRAM, b"\0") for p in paragraphs) + b"\0" * 8
    n = len(text) - 7 - GRAM
    if not paragraphs or n <= 0:
        return equal, np.zeros(LIKE_LANES, np.uint32)
    gram = np.ndarray(n, "<u8", text, strides=(1,)) & np.uint64((1 << 8 * GRAM) - 1)
    line_end = np.cumsum(np.frombuffer(text, np.uint8) == 10)
    h = (gram * np.uint64(0x9E3779B97F4A7C15))[line_end[GRAM - 1:n + GRAM - 1] == np.r_[0, line_end[:n - 1]]]
    lane = (h >> np.uint64(64 - 10)).astype(np.int64)  # nine bits of lane and one of sign
    count = np.bincount(lane, minlength=2 * LIKE_LANES)
    return equal, (count[:LIKE_LANES] - count[LIKE_LANES:]).astype(np.uint32)


def fingerprint(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Of a whole text; an empty one has no paragraph."""
    return vectors(text.split(b"\n") if text else [])


def changed(found: tuple, removed: list[bytes], added: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint after some paragraphs went and others came, without reading the rest."""
    return tuple(a - r + n for a, r, n in zip(found, vectors(removed), vectors(added)))


def likeness(a: tuple, b: tuple) -> float:
    """1 for equal fingerprints, near 0 for texts without common sequences."""
    if all((x == y).all() for x, y in zip(a, b)):
        return 1.0
    x, y = (v[1].view(np.int32).astype(float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def packed(found: tuple) -> bytes:
    return b"".join(lanes.tobytes() for lanes in found)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint``, the packed lanes, for every row; null texts count as empty."""
    return per_text(docs, key, text, [StructField("fingerprint", BinaryType())],
                    lambda: lambda t: (packed(fingerprint(t)),))


def with_next(docs: DataFrame, run, schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Applies ``run`` to (key, text, next text) of every row, in ascending order of ``key``.

    The last row's next text is the first one; a null key comes first, ties go by text.  Rows are
    dealt out by ranges of the key, so each text moves once; only the first row
    of a range also goes to the range before it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(key).cast("double").alias("k"))
    bounds = sorted(set(ids.approxQuantile("k", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    # the number of bounds at or below the key, found natively in a sorted array
    part = F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key).cast("double"))),
                      F.lit(0)) if bounds else F.lit(0)
    part = F.when(F.col(key).isNull(), 0).otherwise(part).cast("int")
    firsts = docs.groupBy(part.alias("part")).agg(
        F.min(F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key")))["key"].alias("key")
    ).orderBy("part").collect()  # one row per range
    before = [(f.key, firsts[i - 1].part) for i, f in enumerate(firsts)]
    rows = docs.select(F.col(key).alias("key"), whole(text).alias("text"), part.alias("part"))
    if before:
        extra = F.broadcast(spark.createDataFrame(before, "first long, earlier int"))
        also = rows.join(extra, F.col("key").eqNullSafe(F.col("first"))).select("key", "text", F.col("earlier").alias("part"), F.lit(True).alias("extra"))
        rows = rows.withColumn("extra", F.lit(False)).unionByName(also)
    else:
        rows = rows.withColumn("extra", F.lit(False))
    dealt = (rows.repartitionById(max(1, len(bounds) + 1), F.col("part"))
             .sortWithinPartitions("extra", F.col("key").asc_nulls_first(), "text"))

    def pairs(batches):
        held = None
        for b in batches:
            for i in range(b.num_rows):
                row = (b["key"][i].as_py(), b["text"][i].as_py(), b["extra"][i].as_py())
                if held and not held[2]:
                    yield held[0], held[1], row[1]
                held = row

    return dealt.mapInArrow(lambda batches: run(pairs(batches)), schema)


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last quarter replaced.

    The replacement is the start of the next text by ``key``.  Returns key, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (digests of the lanes), near_edited and near_next.
    """
    out = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(pairs):
        rows, ahead = [], (None, None)
        for k, this, following in pairs:
            mine = ahead[1] if ahead[0] is this else fingerprint(this.encode())
            ahead = following, fingerprint(following.encode())
            quarter = len(this) // 4
            edited = this[:len(this) - quarter] + following[:quarter]
            kept = this.rfind("\n", 0, len(this) - quarter) + 1  # paragraphs before it stay
            old, new = this[kept:].encode(), edited[kept:].encode()
            after = changed(mine, old.split(b"\n"), new.split(b"\n")) if this else mine
            rows.append((k, len(this), hashlib.sha256(edited.encode()).hexdigest(),
                         hashlib.sha256(packed(mine)).hexdigest(), hashlib.sha256(packed(after)).hexdigest(),
                         likeness(mine, after), likeness(mine, ahead[1])))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return with_next(docs, run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double", key, text)
