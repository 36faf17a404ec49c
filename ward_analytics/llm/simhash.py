"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A text's fingerprint has a bit set where more than half of its shingle hashes have it set.
Near fingerprints are found with a hierarchical index in Gray order: neighbours in that
order share most bits, so each node stores only the bits that its whole group shares and that
its parent does not have yet.  A search adds up the differences on the way down and leaves a
group as soon as they exceed the limit.

The index is built in parts.  A fingerprint is cut into ``max_bits + 2`` blocks; two within
``max_bits`` bits agree in at least two blocks, so each fingerprint goes to one part for
every pair of blocks, and no link is lost between parts.  Equal fingerprints are merged
before that, and each part returns at most one link per fingerprint, so a large group
of copies adds neither rows nor pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ward_analytics.llm.texts import per_text
from ward_analytics.operators.graph import connected_components
from ward_analytics.session import stored

SEED = 42
FANOUT = 8
#: Queries searched at a time, and fingerprints after which a part's index is closed at the next key.
QUERY_BLOCK, PART_ROWS = 4096, 1 << 18
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned fingerprint of a text; zero if it has no word."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = np.cumsum(length) - 1
    start = end - length + 1
    parts = [joined[a:b] for a, b in zip(start[: len(words) - width + 1].tolist(),
                                         end[width - 1:].tolist())]
    h = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
    seen = np.bincount((h.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
                       minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(seen @ _BITS * 2 > len(h), axis=1, bitorder="little")
                          .tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text",
                 ) -> DataFrame:
    """``key`` and ``fp``, the fingerprint's 64 bits as a long, for every row.

    Letters A to Z count as lower case.  Texts of fewer than ``shingle`` words hash as one
    shingle; null, empty and blank texts have fingerprint zero.
    """
    def make():
        return lambda t: (int(np.uint64(fingerprint(t, shingle)).astype(np.int64)),)

    return per_text(docs, key, text, [StructField("fp", LongType())], make)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in the reflected Gray code."""
    for s in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(s))
    return x


def near_pairs(x: np.ndarray, max_bits: int):
    """Blocks (i, j), i < j, of all pairs in ``x`` within ``max_bits``; ``x`` in Gray order."""
    ones, zeros = [x], [~x]
    while len(ones[-1]) > FANOUT:
        at = np.arange(0, len(ones[-1]), FANOUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], at))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], at))
    top = len(ones) - 1
    for k in range(top):  # a node keeps only what its parent does not share
        parent = np.arange(len(ones[k])) // FANOUT
        ones[k], zeros[k] = ones[k] & ~ones[k + 1][parent], zeros[k] & ~zeros[k + 1][parent]
    for first in range(0, len(x), QUERY_BLOCK):
        q = np.repeat(np.arange(first, min(first + QUERY_BLOCK, len(x))), len(ones[top]))
        node = np.tile(np.arange(len(ones[top])), len(q) // len(ones[top]))
        differ = np.zeros(len(q), np.int64)
        for k in range(top, -1, -1):
            differ += np.bitwise_count(x[q] & zeros[k][node])
            differ += np.bitwise_count(~x[q] & ones[k][node])
            keep = (differ <= max_bits) & ((node + 1) * FANOUT ** k > q)  # only later partners
            q, node, differ = q[keep], node[keep], differ[keep]
            if k:
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                q, differ = np.repeat(q, FANOUT), np.repeat(differ, FANOUT)
                inside = node < len(ones[k - 1])
                q, node, differ = q[inside], node[inside], differ[inside]
        yield q[q < node], node[q < node]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest index of each index's group, after the links a-b."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root = root[root]


def _part_links(max_bits: int):
    """Links of a part's fingerprints, each to the first of its group there."""
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(fp, doc):
        fp, at = np.unique(fp, return_index=True)
        order = np.argsort(gray_rank(fp), kind="stable")
        fp, doc = fp[order], doc[at][order]
        root = np.arange(len(fp))
        for i, j in near_pairs(fp, max_bits):
            root = joined(root, i, j)
        linked = root != np.arange(len(fp))
        return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])],
                                          schema=out)

    def run(batches):
        held, rows = [], 0
        for b in batches:
            part, fp, doc = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            fp = fp.astype(np.uint64)
            # close the index between two keys, so that none is cut
            cut = np.flatnonzero(part[1:] != part[:-1]) + 1
            if rows > PART_ROWS and held and len(part):
                cut = np.array([0]) if part[0] != held[-1][2] else cut[:1]
                if len(cut):
                    held.append((fp[:cut[0]], doc[:cut[0]], None))
                    yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
                    held, rows, part, fp, doc = [], 0, part[cut[0]:], fp[cut[0]:], doc[cut[0]:]
            if len(part):
                held.append((fp, doc, part[-1]))
                rows += len(part)
        if held:
            yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))

    return run


def link_fingerprints(marked: DataFrame, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """``fp`` and ``component_id`` for every distinct fingerprint of ``marked`` (key, fp).

    The component is the smallest key that can be reached over fingerprints differing in at
    most ``max_bits`` bits.  Rows with a null key take no part.
    """
    distinct = stored(marked.where(F.col(key).isNotNull()).groupBy("fp")
                      .agg(F.min(key).alias("_doc")), "simhash")
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]

    def block(i: int):
        return F.shiftrightunsigned("fp", edges[i]).bitwiseAND((1 << edges[i + 1] - edges[i]) - 1)

    parts = F.array(*(F.xxhash64(F.lit(i), F.lit(j), block(i), block(j))
                      for i, j in combinations(range(blocks), 2)))
    spread = distinct.select(F.explode(parts).alias("part"), "fp", "_doc")
    links = (spread.repartition("part").sortWithinPartitions("part")
             .mapInArrow(_part_links(max_bits), "a long, b long"))
    found = connected_components(links, "a", "b")
    return (distinct.join(found, distinct["_doc"] == found["id"], "left")
            .select("fp", F.coalesce("component", "_doc").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fp`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links, a row's own key if it has none;
    null for a null key.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle, key, text), "simhash")
    components = stored(link_fingerprints(marked, max_bits, key), "simhash")
    return (marked.join(components, "fp", "left")
            .select(key, "fp", F.when(F.col(key).isNotNull(), F.col("component_id"))
                    .alias("component_id")))
