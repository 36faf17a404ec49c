"""The trie of conversation beginnings: which conversations share their first turns.

Every distinct sequence of first turns is a node, its members are the conversations that start with
it.  The conversations are sorted by their turns, so that the members of a node stand side by side.  For two
neighbours the number of common first turns is known; a sparse table gives its minimum over any range, and
with it the node of any conversation and depth finds its first and its last member by binary search, without
regard to other nodes.

Equal conversations are counted before they are sorted.  The sorted rows are cut into shards of bounded size.  Only nodes
that reach over the edge of a shard are put together afterwards; for that each shard also gets the rows next to it.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.session import stored

#: Bytes of a turn's digest, turns of one shard, and the bits of an id within a block of ids.
DIGEST, SHARD_TURNS, BLOCK_BITS = 16, 200_000, 12
NO_MEMBERS = sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                   ) -> DataFrame:
    """One row per conversation: ``key``, path (a digest of each turn's role and text) and sizes (its code points).

    Turns are ordered by ``turn``, null first, then by role and digest; repeated rows are repeated turns.  Null roles
    and texts are empty, rows with a null key form one conversation.  A conversation takes some 60 bytes a turn.
    """
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    return (turns.select(F.col(key), F.struct(F.col(turn).alias("turn"), role.alias("role"), digest.alias("digest"),
                                              F.length(text).alias("size")).alias("t"))
            .groupBy(key).agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select(key, F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")))


def _distinct_paths(sequences: DataFrame, key: str) -> DataFrame:
    """Equal conversations as one row, sorted by path: shard, path, sizes, first, copies and the digest of their ids."""
    some = sequences.where(F.col(key).isNotNull()).groupBy("path", F.shiftright(F.col(key).cast("long"), BLOCK_BITS).alias("block")).agg(
        F.first("sizes").alias("sizes"), F.min(key).cast("long").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.array_join(F.sort_array(F.collect_list(F.col(key).cast("long"))).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        last, ids_so_far = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                ids = row.pop("ids").encode()
                if last and last["path"] == row["path"]:
                    last["copies"] += row["copies"]
                    ids_so_far.update(b"," + ids)
                    continue
                if last:
                    done.append(last | {"ends": ids_so_far.hexdigest()})
                last, ids_so_far = row, sha256(ids)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if last:
            yield pa.RecordBatch.from_pylist([last | {"ends": ids_so_far.hexdigest()}], schema=schema)

    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("first", pa.int64()), ("copies", pa.int64()),
                        ("ends", pa.string())])
    return (some.repartitionByRange("path").sortWithinPartitions("path", "block").select("path", "sizes", "first", "copies", "ids")
            .mapInArrow(run, "path binary, sizes array<int>, first long, copies long, ends string")
            .withColumn("shard", F.spark_partition_id()))


class RangeMinimum:
    """Minima of any range of an array, from minima over all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            below, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum from ``start`` to before ``end``; no range may be empty."""
        level = np.frexp((end - start).astype(float))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at, table = level == k, self.levels[k]
            out[at] = np.minimum(table[start[at]], table[end[at] - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from ``start`` forwards (step 1) or backwards (-1) over values of ``least`` or more."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            table, first = self.levels[k], at if step > 0 else at - (1 << k) + 1
            inside = np.flatnonzero((first >= 0) & (first < len(table)))
            go = inside[table[first[inside]] >= least[inside]]
            at[go] += step << k
        return at


def shared_turns(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each two neighbours the number of equal turns that both begin with."""
    length = np.diff(offsets)
    both = np.minimum(length[:-1], length[1:])
    pair = np.repeat(np.arange(len(both)), both)
    at = np.arange(len(pair)) - np.repeat(both.cumsum() - both, both)
    differ = (digests[offsets[pair] + at] != digests[offsets[pair + 1] + at]).any(axis=1)
    shared = both.copy()
    np.minimum.at(shared, pair[differ], at[differ])
    return shared


def shard_nodes(rows: list[dict], before: bytes | None, after: bytes | None) -> dict[str, np.ndarray | list]:
    """All nodes of sorted distinct conversations, ``before`` and ``after`` being the paths next to them, if any.

    Sums and minima cover the shard.  A node or parent that reaches over an edge has a key; others are complete.
    """
    paths = [before or b"", *(r["path"] for r in rows), after or b""]
    offsets = np.concatenate([[0], np.cumsum([len(p) // DIGEST for p in paths])])
    shared = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, DIGEST // 8), offsets)
    shared[[0, -1]] = np.where([before is None, after is None], -1, shared[[0, -1]])
    length = np.diff(offsets)[1:-1]
    n, first, copies = len(rows), np.array([r["first"] for r in rows]), np.array([r["copies"] for r in rows])
    # text before each depth, of all conversations in one array with a place for their end
    size = np.concatenate([np.append(np.array(r["sizes"], np.int64), 0) for r in rows])
    begin = np.concatenate([[0], np.cumsum(length + 1)])
    cum = np.concatenate([[0], size.cumsum()])
    cum = cum[:-1] - np.repeat(cum[begin[:-1]], length + 1)
    total = cum[begin[1:] - 1]

    doc = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(doc)) - begin[doc]
    table = RangeMinimum(shared)
    left = np.maximum(table.reach(doc, depth, -1), 0)
    right = np.minimum(table.reach(doc + 1, depth, 1), n)  # one after the last member
    spans = ((left == 0) & (shared[0] >= depth)) | ((right == n) & (shared[-1] >= depth))
    smallest = RangeMinimum(first).of(left, right)

    members = np.concatenate([[0], copies.cumsum()])
    texts = np.concatenate([[0], (copies * total).cumsum()])
    new = np.concatenate([[0], (total - cum[begin[:-1] + np.maximum(shared[:-1], 0)]).cumsum()])
    leaf = np.concatenate([[0], (shared[1:] < length).cumsum()])
    at = np.flatnonzero(left == doc)  # each node once, at its first member
    i, d, r, above = doc[at], depth[at], right[at], np.maximum(depth[at] - 1, 0)
    own = cum[begin[i] + above]
    fresh = total[i] - cum[begin[i] + np.maximum(shared[i], above)]
    # a child begins where a conversation shares just the node with the one before it
    places = np.sort(shared[:-1] * (n + 1) + np.arange(n))
    later = np.searchsorted(places, d * (n + 1) + r) - np.searchsorted(places, d * (n + 1) + i + 1)
    n_convs = members[r] - members[i]

    def key(j: int, k: int) -> bytes:
        return blake2b(paths[j + 1][:k * DIGEST], digest_size=DIGEST).digest()

    parent = at - (d > 0)
    return {
        "node": [key(j, k) if s else None for j, k, s in zip(i.tolist(), d.tolist(), spans[at].tolist())],
        "parent": [key(j, k - 1) if s and k else None for j, k, s in zip(i.tolist(), d.tolist(), spans[parent].tolist())],
        "conv_id": smallest[at], "depth": d, "parent_conv_id": pa.array(smallest[parent], mask=d == 0), "n_convs": n_convs,
        "n_children": later + ((length[i] > d) & (shared[i] <= d)), "n_leaves": leaf[r] - leaf[i],
        "saved_tokens": texts[r] - texts[i] - n_convs * own - (new[r] - new[i + 1] + fresh),
        "ends_sha256": [rows[j]["ends"] if e else "" for j, e in zip(i.tolist(), (length[i] == d).tolist())],
    }


_NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


def _shards(batches):
    """Nodes of sorted rows, cut into shards; rows without copies are those next to the partition's own."""
    schema = pa.schema([(c, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[t])
                        for c, t in (x.split() for x in _NODES.split(", "))])
    held, turns, before, shard = [], 0, None, None

    def nodes(after):
        found = shard_nodes(held, before, after)
        for i in range(0, len(found["depth"]), 1 << 15):
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name][i:i + (1 << 15)], f.type) for f in schema], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            new_part = row["shard"] != shard
            if held and (new_part or not row["copies"] or turns > SHARD_TURNS):
                yield from nodes(None if new_part else row["path"])
                before, held, turns = held[-1]["path"], [], 0
            if new_part:
                before, shard = None, row["shard"]
            if row["copies"]:
                held.append(row)
                turns += 1 + len(row["sizes"])
            else:
                before = row["path"]
    if held:
        yield from nodes(None)


def prefix_trie(sequences: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns) to whole conversations.

    ``sequences`` is made as by :func:`turn_sequences`, ``key`` being a whole number that does not repeat; rows with a
    null key take no part, those without turns are members of the root.  Returns conv_id, the smallest member; depth; parent_conv_id,
    that of the node one turn shorter; n_convs, its members; n_children; n_leaves, the nodes below it (or itself) without children;
    saved_tokens, the code points of text that need not be read again if each node below it is read once; and
    ends_sha256, a digest of the ids of all conversations that end there.  An empty table gives an empty result.
    """
    rows = stored(_distinct_paths(sequences, key), "prefix_trie")
    edges = rows.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = "(order by shard)"  # one row for each partition
    beside = edges.select("shard", F.expr(f"array(lag(high) over {order}, lead(low) over {order})").alias("next"))
    beside = beside.select("shard", F.explode("next").alias("path")).where("path is not null")
    both = rows.unionByName(beside, allowMissingColumns=True)
    found = stored(both.repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(_shards, _NODES), "prefix_trie")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = stored(found.where("node is not null").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums), F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent").alias("parent"), F.min("parent_conv_id").alias("parent_conv_id")), "prefix_trie")
    nodes = whole.unionByName(found.where("node is null"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    ends = F.when(F.col("ends_sha256") == "", NO_MEMBERS).otherwise(F.col("ends_sha256"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), *sums, ends.alias("ends_sha256"))
