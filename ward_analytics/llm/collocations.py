"""Collocations: words that stand together far more often than chance would have it.

Every task indexes its texts in shards of bounded size.  A shard is an FM-index over word ids:
the words sorted by what follows them and, mirrored, by what precedes them, each order with the word
next to it on the other side (its Burrows-Wheeler transform).  A phrase is an interval in both orders at
once, so it can grow at either end; growing all phrases of one length gives those of the next
with their counts.  The counts of all shards are summed.

A phrase is as frequent as its rarest part at most.  So words are counted first, then pairs of
frequent words, then longer phrases of frequent pairs.  What is frequent reaches the tasks as a bit map of bounded
size: a chance hit costs some work and never changes a count.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.llm.texts import whole
from ward_analytics.session import stored

#: Bytes of text in one shard, and the largest bit map of frequent phrases (16 MB).
SHARD, MOST_BITS = 10_000_000, 1 << 27
LONGEST = 5
#: Where phrases end, and tabs as spaces.
_CUTS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\t", b"\n" * 10 + b" ")


def numbered(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The word ids of texts, 0 standing between pieces and at both ends, and the words by id."""
    joined = b"\n".join([b"", *texts, b""]).lower().translate(_CUTS).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").values
    words = pa.concat_arrays([pa.array([b"\n"], words.type), words.filter(pc.not_equal(words, b""))])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy()[1:], coded.dictionary


def without(ids: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """``ids`` with a 0 before each place in ``cut``, runs of 0 and single words between two of them removed."""
    ids = np.insert(ids, np.flatnonzero(cut), 0)
    alone = (ids[1:-1] != 0) & (ids[:-2] == 0) & (ids[2:] == 0)
    ids = ids[np.concatenate([[True], ~alone, [True]])]
    return ids[np.concatenate([[True], (ids[1:] != 0) | (ids[:-1] != 0)])]


def order(ids: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``ids`` sorted by the ``depth`` ids from there on, around the end."""
    rank, width = ids.astype(np.int64), 1
    while width < depth:
        step = min(width, depth - width)
        rank, width = rank * (int(rank.max()) + 1) + np.roll(rank, -step), width + step
        at = np.argsort(rank)
        new = np.concatenate([[0], np.cumsum(np.diff(rank[at]) != 0)])
        rank = np.empty_like(rank)
        rank[at] = new
    return at


class Index:
    """Phrases of up to ``depth`` ids, each an interval in the order of what follows and of what precedes."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.starts = ids, order(ids, depth)
        self.first = np.bincount(ids).cumsum()
        mirrored = ids[::-1]
        beside = ids[self.starts - 1], mirrored[order(mirrored, depth) - 1]
        #: The id beside each place of an order, and the place that the phrase grown by it has.
        self.sides = [(b, self._places(b)) for b in beside]

    @staticmethod
    def _places(beside: np.ndarray) -> np.ndarray:
        places = np.empty(len(beside), np.int64)
        places[np.argsort(beside, kind="stable")] = np.arange(len(beside))
        return places

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the interval of each id starts in both orders, and its length."""
        start, end = self.first[:-1], self.first[1:]
        return start[end > start], start[end > start], (end - start)[end > start]

    def grown(self, phrases: tuple, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that are one id longer at the front (side 0) or at the end (side 1)."""
        own, other, count = phrases[side], phrases[1 - side], phrases[2]
        beside, places = self.sides[side]
        if not len(count):
            return phrases
        parent = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(parent)) + np.repeat(own - count.cumsum() + count, count)
        ended = beside[at] == 0
        other = other + np.bincount(parent[ended], minlength=len(count))
        came = np.full(len(beside), -1)
        came[places[at[~ended]]] = parent[~ended]
        at = np.flatnonzero(came >= 0)  # in order, so that each new phrase is one run
        if not len(at):
            return (at, at, at)
        parent, new = came[at], np.searchsorted(self.first, at, "right")
        start = np.flatnonzero(np.concatenate([[True], (parent[1:] != parent[:-1]) | (new[1:] != new[:-1])]))
        count, own, parent = np.diff(np.append(start, len(at))), at[start], parent[start]
        # in the other order the new phrases of one parent follow each other by their new id
        by = np.argsort(parent, kind="stable")
        before = count[by].cumsum() - count[by]
        head = np.concatenate([[True], np.diff(parent[by]) != 0])
        before -= np.repeat(before[head], np.diff(np.append(np.flatnonzero(head), len(by))))
        grown = np.empty_like(own)
        grown[by] = other[parent[by]] + before
        return (own, grown, count) if side == 0 else (grown, own, count)


def _joined(words: pa.Array, ids: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    return pc.binary_join_element_wise(*(words.take(pa.array(ids[starts + i])) for i in range(length)),
                                       pa.scalar(b" ", words.type))


def _known(bits: np.ndarray | None, lang: str, phrases: pa.Array) -> np.ndarray:
    """Which phrases may be frequent."""
    seed = crc32(lang.encode() + b" ")
    at = np.fromiter((crc32(p, seed) for p in phrases.to_pylist()), np.int64, len(phrases)) % (8 * len(bits))
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def shard_counts(lang: str, texts: list[bytes], words_bits=None, pairs_bits=None):
    """Phrases of a shard with their counts: words, then pairs, then longer ones, by the bit maps given."""
    ids, words = numbered(texts)
    if words_bits is None:
        count = np.bincount(ids, minlength=len(words))
        count[0] = 0
        yield pc.if_else(pa.array(count > 0), words, pa.scalar(b"", words.type)), np.where(count, count, len(ids) - (ids == 0).sum())
        return
    known = _known(words_bits, lang, words)
    known[0] = False
    ids = without(np.where(known[ids], ids, 0), np.zeros(len(ids), bool))
    longest = 2
    if pairs_bits is not None and len(ids) > 2:
        pair = ids[:-1].astype(np.int64) * len(words) + ids[1:]
        both = (ids[:-1] != 0) & (ids[1:] != 0)
        distinct, first, which = np.unique(pair[both], return_index=True, return_inverse=True)
        rare = np.zeros(len(ids), bool)
        rare[1:][both] = ~_known(pairs_bits, lang, _joined(words, ids, np.flatnonzero(both)[first], 2))[which]
        ids, longest = without(ids, rare), LONGEST
    if len(ids) < 3:
        return
    index = Index(ids, longest)
    phrases = index.words()
    for length in range(2, longest + 1):
        phrases = index.grown(phrases, length % 2)
        if length > 2 or pairs_bits is None:
            yield _joined(words, ids, index.starts[phrases[0]], length), phrases[2]


def _counts(docs: DataFrame, least: int, *bits) -> DataFrame:
    """lang, phrase and a, the count over all shards, from ``least`` on; the empty phrase counts all words."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    shared = [docs.sparkSession.sparkContext.broadcast(b) for b in bits]

    def run(batches):
        held, size = {}, 0

        def counted():
            for lang, texts in held.items():
                for phrases, n in shard_counts(lang, texts, *(b.value for b in shared)):
                    for i in range(0, len(n), 1 << 16):
                        part = phrases[i:i + (1 << 16)].cast(pa.large_string()).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), part,
                                                          pa.array(n[i:i + (1 << 16)], pa.int64())], schema=schema)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= SHARD:
                    yield from counted()
                    held, size = {}, 0
        yield from counted()

    texts = docs.select(F.coalesce("_lang", F.lit("und")), F.col("_text").cast("binary"))
    return (texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == "")))


def _bit_map(frequent: DataFrame) -> np.ndarray:
    """A bit for the checksum of every phrase; its size is bounded however many there are."""
    size = min(MOST_BITS, max(1 << 10, 1 << (32 * frequent.count()).bit_length()))
    at = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % size
    found = (frequent.groupBy(F.shiftright(at, 3).alias("byte"))
             .agg(F.bit_or(F.pow(F.lit(2), at % 8).cast("int")).alias("bits")).toArrow())
    bits = np.zeros(size // 8, np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits


def frequent_phrases(docs: DataFrame, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase and its count a for all phrases of one to five words that occur ``least`` times or more.

    The letters A to Z count as lower case; phrases do not cross a line end or one of ``.,;:!?``.  Null
    texts are empty, a null lang is ``und``.  The empty phrase has the number of all words of a lang.
    """
    docs = docs.select(F.col(lang).cast("string").alias("_lang"), whole(text).alias("_text"))
    words = stored(_counts(docs, least), "collocations")
    known = _bit_map(words)
    pairs = stored(_counts(docs, least, known), "collocations")
    longer = stored(_counts(docs, least, known, _bit_map(pairs)), "collocations")
    return words.unionByName(pairs).unionByName(longer)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang",
                 ) -> DataFrame:
    """The strongest phrases of two to five words of each lang, as lang, rank, phrase, a, l, r, n and score.

    A phrase with ``a`` occurrences, cut into two parts with ``l`` and ``r``, scores floor(1000 * a * n / (l * r)),
    ``n`` being the number of all words; its lowest-scoring cut counts, of equal ones the first.  A phrase
    is left out if a word can be added at one end without losing an occurrence.  Ties go to the more frequent phrase,
    then to the first in byte order.  Fewer phrases than ``top`` give fewer rows, an empty table none.
    """
    found = frequent_phrases(docs, least, text, lang).withColumn("_w", F.split("phrase", " "))
    total = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    several = found.where("size(_w) > 1")
    ends = several.where("size(_w) > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.expr("slice(_w, 1, size(_w) - 1)"), " "), F.array_join(F.expr("slice(_w, 2, size(_w) - 1)"), " "))).alias("phrase"))
    kept = several.join(ends.groupBy("lang", "phrase").agg(F.max("a").alias("_longer")), ["lang", "phrase"], "left") \
        .where("_longer is null or _longer < a")
    cuts = kept.select("lang", "phrase", "a", "_w", F.explode(F.expr("sequence(1, size(_w) - 1)")).alias("_k")).select(
        "lang", "phrase", "a", "_k", F.array_join(F.expr("slice(_w, 1, _k)"), " ").alias("_first"),
        F.array_join(F.expr("slice(_w, _k + 1, size(_w))"), " ").alias("_rest"))
    first = found.select("lang", F.col("phrase").alias("_first"), F.col("a").alias("l"))
    rest = found.select("lang", F.col("phrase").alias("_rest"), F.col("a").alias("r"))
    exact = {c: f"cast({c} as decimal(16,0))" for c in "alrn"}
    scored = cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(total, "lang").withColumn(
        "score", F.expr(f"1000 * {exact['a']} * {exact['n']} div ({exact['l']} * {exact['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "_k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
