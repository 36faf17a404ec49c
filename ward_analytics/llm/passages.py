"""Passages that repeat across documents, also with small changes, found over compact windows.

A compact window is a stretch of text in which one position has the smallest hash: a node of the
Cartesian tree over the hashes of all five-word shingles.  Only nodes whose window is at least
as long as a passage matter, and they are the minima of the sliding windows of that length.  Two
documents that share a passage have such a node at the same place of it; if it was changed a
little, they still have one under most of several independent hashes.

A node's key also holds the smallest hash on one side of it, and its context the one on the other.
Sorted by key and context, places of like passages adjoin, and each is compared with a place just
before it: the work grows with the text, however many documents share a passage.  Comparing aligns
the shingles around both places and keeps the intervals that are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.llm.texts import SLICE, whole
from ward_analytics.operators.graph import connected_components
from ward_analytics.session import stored

SHINGLE = 5
#: Words of the shortest passage, its shingles, and the share of all shingles that both sides must have.
PASSAGE, SIMILAR = 50, 0.8
WIDTH = PASSAGE - SHINGLE + 1
#: Independent hashes; shingles on one side of a node that any passage around it has; words put in or left out.
HASHES, SIDE, SHIFT = 4, WIDTH // 2 - 1, 5
#: How far from a node its context begins, on the side that is not in the key.
BEYOND = 9
#: Places of one key and context that are compared with the same one before them.
RUN = 64
#: Bytes of text that a task works on at once, unless one text is longer; intervals aligned at once.
BYTES, BLOCKS = 1 << 21, 4000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def sliding(f, x: np.ndarray, width: int) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``width`` neighbours, in a few passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = f(x[:-step], x[step:]), done + step
    return x


def anchors(shingles: np.ndarray, width: int, end: np.ndarray | None = None) -> np.ndarray:
    """Positions that are smallest in a window of at least ``width``; of equal neighbours the first.

    ``end`` tells for each position where its text ends, if there are several one after another.
    """
    n = len(shingles)
    if n < width:
        return np.zeros(0, np.int64)
    end = np.full(n, n) if end is None else end
    low = sliding(np.minimum, shingles, width)
    low = np.where(np.arange(width, n + 1) <= end[:len(low)], low, np.uint64(0))
    most = sliding(np.maximum, np.pad(low, width - 1), width)
    first = np.r_[True, (shingles[1:] != shingles[:-1]) | (end[1:] != end[:-1])]
    return np.flatnonzero((most == shingles) & first)


def shingled(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every five words in a row, all texts one after another; where each text's begin and end."""
    import xxhash

    words = [t.lower().split() for t in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    w = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, size.sum())
    h, n = np.zeros(len(w), np.uint64), max(0, len(w) - SHINGLE + 1)
    for i in range(SHINGLE):
        h[:n] = _mixed(h[:n] * _PRIME + w[i:i + n])
    begin = np.cumsum(size) - size
    return h, begin, begin + np.maximum(size - SHINGLE + 1, 0)


def places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, context, number of the text and position of all nodes.

    A passage around a node has one of its two sides whole, so one of its two keys.
    """
    h, begin, end = shingled(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[begin, len(h)]))
    begins, ends = begin[text], end[text]
    beside = SIDE - SHINGLE + 1  # shingles that share no word with the node
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(h) >= WIDTH:
        hashes = [_mixed((h ^ np.uint64(i + 1)) * _PRIME) for i in range(HASHES)]
        lows = [sliding(np.minimum, x, beside) for x in hashes]
        for i, own in enumerate(hashes):
            at, low = anchors(own, WIDTH, ends), lows[i - 1]
            for side, (first, over) in enumerate(((at - SIDE, at + BEYOND), (at + SHINGLE, at - BEYOND - beside + 1))):
                inside = (first >= begins[at]) & (first + beside <= ends[at])
                first, over, near = first[inside], over[inside], at[inside]
                key = _mixed((own[near] + np.uint64(2 * i + side)) * _PRIME + low[first])
                known = (over >= begins[near]) & (over + beside <= ends[near])
                context = np.where(known, lows[i - 2][np.where(known, over, 0)] >> np.uint64(33), np.uint64(0))
                found.append((key, context.astype(np.int64), near))
    key, context, at = (np.concatenate(x) for x in zip(*found))
    return key.view(np.int64), context, text[at], at - begins[at]


def gathered(key: np.ndarray, context: np.ndarray, doc: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The same places, those of one key and context linked here and only their first left under the key.

    A link is a key of its own with two places.  A passage that very many documents share so
    reaches the shuffle once per slice of documents.
    """
    order = np.lexsort((at, doc, context, key))
    key, context, doc, at = (x[order] for x in (key, context, doc, at))
    new = np.r_[True, (key[1:] != key[:-1]) | (context[1:] != context[:-1])][:len(key)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    more = np.flatnonzero(~new & (doc != doc[head]) & np.r_[True, doc[1:] != doc[:-1]][:len(key)])
    head = head[more]
    link = _mixed(_mixed(key[more].view(np.uint64) + doc[more].view(np.uint64) * _PRIME) + doc[head].view(np.uint64)).view(np.int64)
    none = np.zeros(len(more), np.int64)
    return [np.concatenate(x) for x in ((key[new], link, link), (context[new], none, none),
                                        (doc[new], doc[more], doc[head]), (at[new], at[more], at[head]))]


def neighbours(batches: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """For places (key, context, doc, at) in this order: doc and at of each, then of the place before it to compare with."""
    kept = tuple(np.zeros(0, np.int64) for _ in range(4))
    for batch in batches:
        if not len(batch[0]):
            continue
        seen = len(kept[0])
        key, context, doc, at = rows = tuple(np.concatenate(x) for x in zip(kept, batch))
        i = np.arange(len(key))
        same_key = np.r_[False, key[1:] == key[:-1]]
        new = ~(same_key & np.r_[False, context[1:] == context[:-1]])
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        before = np.where(new, i - 1, start + (i - start - 1) // RUN * RUN)
        use = np.flatnonzero((i >= seen) & same_key & (doc != doc[before]))
        yield doc[use], at[use], doc[before[use]], at[before[use]]
        kept = tuple(x[start[-1] + (i[-1] - start[-1]) // RUN * RUN:] for x in rows)


def alike(h: np.ndarray, at: np.ndarray, apart: np.ndarray, a: tuple, b: tuple) -> np.ndarray:
    """Similar intervals around blocks of ``WIDTH`` shingles from ``at`` and those ``apart`` from them.

    ``a`` and ``b`` are where both texts begin and end in ``h``.  Rows: block, first and last
    shingle on the one side, the same on the other.
    """
    here = at[:, None] + np.arange(1 - WIDTH, 2 * WIDTH - 1)
    fine = (here >= a[0][:, None]) & (here < a[1][:, None])
    left = h[np.where(fine, here, 0)]
    start = np.arange(here.shape[1] - WIDTH + 1)
    common, partner = np.zeros((len(at), len(start)), np.int32), np.full(here.shape, -1)
    for shift in sorted(range(-SHIFT, SHIFT + 1), key=abs):
        there = here + (apart[:, None] + shift)
        same = fine & (partner < 0) & (there >= b[0][:, None]) & (there < b[1][:, None])
        same &= left == h[np.where(same, there, 0)]
        if same.any():
            partner[same] = there[same]
            total = np.pad(np.cumsum(same, 1, dtype=np.int32), ((0, 0), (1, 0)))
            common += total[:, start + WIDTH - max(0, shift)] - total[:, start + max(0, -shift)]
    enough = np.pad(np.cumsum(common >= SIMILAR * (2 * WIDTH - common), 1), ((0, 0), (WIDTH, WIDTH - 1)), mode="edge")
    enough[:, :WIDTH] = 0
    inside = np.pad(enough[:, WIDTH:] > enough[:, :-WIDTH], ((0, 0), (0, 1)))
    edge = np.flatnonzero(np.diff(np.r_[False, inside.ravel()]))
    matched = np.flatnonzero(np.pad(partner >= 0, ((0, 0), (0, 1))).ravel())
    first, last = matched[np.searchsorted(matched, edge[::2])], matched[np.searchsorted(matched, edge[1::2]) - 1]
    block, columns = first // inside.shape[1], inside.shape[1]
    first, last = first % columns, last % columns
    return np.stack([block, here[block, first], here[block, last], partner[block, first], partner[block, last]], 1)


def compared(texts_a: list[bytes], texts_b: list[bytes], pair: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> list[list[tuple]]:
    """For each pair of texts the similar ranges of words (start and end in a, then in b) around its places."""
    number = {t: i for i, t in enumerate(dict.fromkeys(chain(texts_a, texts_b)))}
    h, begin, end = shingled(list(number))
    of_a, of_b = (np.fromiter((number[t] for t in x), np.int64, len(x)) for x in (texts_a, texts_b))
    at_a, at_b = at_a + begin[of_a[pair]], at_b + begin[of_b[pair]]
    block = (at_a - begin[of_a[pair]]) // WIDTH
    _, one = np.unique(np.stack([pair, at_b - at_a, block]), axis=1, return_index=True)
    pair, apart, at = pair[one], (at_b - at_a)[one], begin[of_a[pair[one]]] + block[one] * WIDTH
    out: list[list[tuple]] = [[] for _ in texts_a]
    found = []
    for i in range(0, len(pair), BLOCKS):
        a, b = of_a[pair[i:i + BLOCKS]], of_b[pair[i:i + BLOCKS]]
        r = alike(h, at[i:i + BLOCKS], apart[i:i + BLOCKS], (begin[a], end[a]), (begin[b], end[b]))
        p = pair[i:i + BLOCKS][r[:, 0]]
        found.append(np.stack([p, r[:, 1] - begin[of_a[p]], r[:, 2] - begin[of_a[p]] + SHINGLE,
                               r[:, 3] - begin[of_b[p]], r[:, 4] - begin[of_b[p]] + SHINGLE], 1))
    if found:
        r = np.concatenate(found)
        for p, *new in r[np.lexsort((r[:, 1], r[:, 1] - r[:, 3], r[:, 0]))].tolist():
            last = out[p][-1] if out[p] else None
            if last and last[0] - last[2] == new[0] - new[2] and new[0] <= last[1]:
                out[p][-1] = (last[0], max(last[1], new[1]), last[2], max(last[3], new[3]))
            else:
                out[p].append(tuple(new))
    return out


def _slices(batches: Iterator[pa.RecordBatch], *texts: int) -> Iterator[pa.RecordBatch]:
    """The batches cut where the texts in the given columns reach ``BYTES``, or after ``SLICE`` rows."""
    for b in batches:
        size = sum(pc.binary_length(b.column(i)).to_numpy(zero_copy_only=False).astype(np.int64) for i in texts)
        part = np.maximum.accumulate(np.cumsum(size) // BYTES * len(size) + np.arange(len(size)) // SLICE) if len(size) else size
        cut = [0, *(np.flatnonzero(np.diff(part)) + 1), b.num_rows] if len(size) else []
        yield from (b.slice(i, j - i) for i, j in zip(cut, cut[1:]))


def _find(batches):
    for b in _slices(batches, 1):
        key, context, text, at = places(b.column(1).to_pylist())
        key, context, doc, at = gathered(key, context, b.column(0).to_numpy()[text], at)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(context << 32 | at)], names=["key", "doc", "place"])


def _pair(batches):
    sorted_places = ((key, place >> 32, doc, place & 0xFFFFFFFF) for key, doc, place in (
        [c.to_numpy() for c in b.columns] for b in batches))
    for doc, at, other, other_at in neighbours(sorted_places):
        swap = doc < other
        yield pa.RecordBatch.from_arrays([pa.array(np.where(swap, x, y)) for x, y in (
            (other, doc), (doc, other), (other_at << 32 | at, at << 32 | other_at))], names=["a", "b", "spot"])


def _compare(batches):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for b in _slices(batches, 3, 4):
        spots = b.column(2)
        flat = spots.flatten().to_numpy()
        pair = np.repeat(np.arange(b.num_rows), pc.list_value_length(spots).to_numpy())
        found = compared(b.column(3).to_pylist(), b.column(4).to_pylist(), pair, flat >> 32, flat & 0xFFFFFFFF)
        sides = [pa.array([[{"start": r[i], "end": r[i + 1]} for r in rows] for rows in found], spans) for i in (0, 2)]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *sides], names=["a", "b", "in_a", "in_b"]).filter(
            pa.array([bool(rows) for rows in found]))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: key, class_id, links and passages.

    ``passages`` are the ranges of words (from 0, end excluded) that also stand in another
    document, case aside, whole or so little changed that 50 words around share 0.8 of their
    five-word shingles; ranges may overlap.  ``links`` counts them, ``class_id`` is the smallest key reachable
    over them, the own one without any.  Rows with a null key have no passages; rows that
    repeat a key count as one document and get the passages of all of them.
    """
    spans = "array<struct<start: bigint, end: bigint>>"
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), whole(text).cast("binary").alias("text"))
    spots = texts.mapInArrow(_find, "key long, doc long, place long")
    spots = spots.repartition("key").sortWithinPartitions("key", F.shiftright("place", 32), "doc")
    pairs = stored(spots.mapInArrow(_pair, "a long, b long, spot long").groupBy("a", "b").agg(F.collect_set("spot").alias("spots")), "passages")
    near = stored(
        pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "spots", "text_a", "text_b")
        .mapInArrow(_compare, f"a long, b long, in_a {spans}, in_b {spans}"), "passages")
    classes = connected_components(near.select("a", "b"), "a", "b")
    both = near.select(F.col("a").alias("doc"), F.col("in_a").alias("found")).unionByName(
        near.select(F.col("b").alias("doc"), F.col("in_b").alias("found")))
    found = both.groupBy("doc").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))).alias("passages"))
    found = stored(found.join(classes, F.col("doc") == F.col("id")).select("doc", "component", "passages"), "passages")
    return docs.select(F.col(key).cast("long").alias(key)).join(found, F.col(key) == F.col("doc"), "left").select(
        key, F.coalesce("component", key).alias("class_id"), F.coalesce(F.size("passages"), F.lit(0)).alias("links"),
        F.coalesce("passages", F.array().cast(spans)).alias("passages"))
