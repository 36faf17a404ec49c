"""Exact top-k search by inner product with an impact-ordered index.

Vectors are integers.  For each component the index holds the vectors in order of their value, cut
into segments of about equal value.  For a query, a segment's impact is what it adds to a score
beyond the least that this component can add.  Segments are processed by descending impact,
score at a time.  A component in which a vector was not met yet adds the next impact at most.  The vectors that
may still be among the best k by this bound are the possible members; all others are proven
out.  The search stops when exact scores of the members cost less than reading on.

The index is split into shards.  Each stays in one task, to which the queries come one after another; it
answers each with its own best k, from which the best k overall are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.session import stored

SCALE = 256
#: Vectors per shard, tasks that search at least, segments per component.
SHARD, SEARCHES, SEGMENTS = 16_384, 16, 16
#: Segments after which a search looks whether it can stop.
LOOK = 128


class Shard:
    """The index over some integer vectors, a row each; ties go to smaller ``ids``."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = ids[order], x[order].astype(float)  # exact: sums stay far below 2**53
        n, width = self.x.shape
        by_value = np.argsort(self.x, 0, kind="stable")
        cuts = np.unique(np.linspace(0, n, min(SEGMENTS, n) + 1).astype(int))
        self.posting = [by_value[a:b, d].astype(np.int32) for d in range(width) for a, b in zip(cuts, cuts[1:])]
        self.count = np.tile(np.diff(cuts), width)
        ends = np.take_along_axis(self.x, by_value, 0)
        self.low, self.high = ends[cuts[:-1]].T, ends[cuts[1:] - 1].T  # [component, segment]

    def search(self, q: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the best k for one query; ``skip``: an id left out."""
        q, (n, width) = q.astype(float), self.x.shape
        own = np.searchsorted(self.ids, skip)
        own = own if own < n and self.ids[own] == skip else None
        wanted = min(k, n - (own is not None))
        if wanted <= 0:
            return np.zeros(0, int), np.zeros(0)
        a, b = q[:, None] * self.low, q[:, None] * self.high
        least = np.minimum(a, b).min(1, keepdims=True)
        impact = np.maximum(a, b) - least
        # a power of two above any sum of impacts; while all stays exact, one sum holds both the
        # impacts met and, in its upper part, their number
        unit = 2.0 ** int(impact.max(1).sum()).bit_length()
        packed, impact = unit * (width + 1) <= 2.0 ** 53, impact.ravel()
        order = np.argsort(-impact, kind="stable")
        met, number, unread, needed = np.zeros(n), np.zeros(n), n * width, -np.inf
        for i in range(0, len(order), LOOK):
            now = order[i:i + LOOK]
            rows = np.concatenate([self.posting[s] for s in now])
            met += np.bincount(rows, np.repeat(impact[now] + unit * packed, self.count[now]), n)
            unread -= int(self.count[now].sum())
            number = np.floor(met / unit) if packed else number + np.bincount(rows, minlength=n)
            ahead = impact[order[i + LOOK]] if i + LOOK < len(order) else 0.0
            bound = met - number * (unit * packed) + (width - number) * ahead
            if own is not None:
                bound[own] = -np.inf
            # the k-th best exact score so far: what a possible member must be able to reach
            likely = np.argpartition(bound, n - min(n, 4 * wanted))[n - min(n, 4 * wanted):]
            likely = likely[likely != own] if own is not None else likely
            needed = max(needed, np.sort(self.x[likely] @ q)[-wanted] - least.sum()) if len(likely) >= wanted else needed
            members = np.flatnonzero((bound >= needed) & (bound > -np.inf))
            if len(members) * width <= unread:  # rescoring them costs less than reading on
                break
        score = (self.x if len(members) == n else self.x[members]) @ q
        best = np.lexsort((self.ids[members], -score))[:k]
        return members[best], score[best].astype(np.int64)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """key and x, the components as whole numbers; without null or non-finite ones."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0)).where(fine)
            .select(F.col(key).alias("id"), F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("x")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Rows (width, asks, id, x) in this order as runs of one width and kind: width, asks, ids and a matrix."""
    for b in batches:
        width, asks, ids = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        flat, start = b.column(3).flatten().to_numpy(), np.cumsum(width) - width
        cut = np.flatnonzero((width[1:] != width[:-1]) | (asks[1:] != asks[:-1])) + 1
        for i, j in zip([0, *cut], [*cut, len(width)]):
            if i < j:
                yield int(width[i]), bool(asks[i]), ids[i:j], flat[start[i]:start[i] + (j - i) * width[i]].reshape(j - i, -1)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a shard for the queries that come after its vectors; nothing but the shard is kept."""
    held, shards, of = [], [], None
    for width, asks, ids, x in _runs(batches):
        if width != of:
            held, shards, of = [], [], width
        if not asks:
            held.append((ids, x))
        if held and (asks or sum(len(i) for i, _ in held) > 2 * SHARD):
            shards.append(Shard(*(np.concatenate(c) for c in zip(*held))))
            held = []
        found = []
        for one, v in zip(ids.tolist(), x) if asks else ():
            for shard in shards:
                at, score = shard.search(v, k, one)
                found += zip([one] * len(at), shard.ids[at].tolist(), score.tolist())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query, itself left out.

    Components x become floor(256 * x).  Returns query_id, rank (from 1), the found ``key`` and score;
    all other vectors if there are fewer than ``k``; ties go to the smaller key.  Vectors
    that are null or empty or hold null or non-finite components take no part.  Only vectors
    of a query's own length are compared with it.  Scores are exact below 2**53.
    """
    rows, asked = stored(usable(vectors, key, vector), "impact_index"), stored(usable(queries, key, vector), "impact_index")
    shards = max(1, -(-rows.count() // SHARD))
    parts = -(-SEARCHES // shards)  # a shard is sent to several tasks only while there are few

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def hashed(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    index = rows.select(hashed(shards, 0).alias("shard"), every(parts).alias("part"), F.lit(False).alias("asks"), "id", "x")
    asks = asked.select(every(shards).alias("shard"), hashed(parts, 1).alias("part"), F.lit(True).alias("asks"), "id", "x")
    met = (index.unionByName(asks).withColumn("width", F.size("x")).repartitionById(shards * parts, F.col("shard") * parts + F.col("part"))
           .select("width", "asks", "id", "x").sortWithinPartitions("width", "asks"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.mapInArrow(lambda batches: _search(batches, k), "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))
