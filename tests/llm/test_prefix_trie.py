"""Nodes of conversation beginnings against a trie built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ward_analytics.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(convs: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    out = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = {x for x in below if len(x) == len(node) + 1}
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        out.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


# Made-up chat turns for the test: few distinct ones, so that many conversations begin alike.
TURNS = [("user", "hi"), ("user", "héllo 🙂"), ("assistant", ""), ("", "x" * 30)]


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_equals_a_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", 3)
    rng = np.random.default_rng(shard_turns)
    convs = {int(c): [TURNS[k] for k in rng.choice(4, rng.integers(1, 7), p=[.6, .2, .1, .1])] for c in rng.permutation(150)}
    convs |= {1000 + c: [TURNS[0]] * 9 for c in range(60)}
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)
    assert rows_of(prefix_trie.prefix_trie(prefix_trie.turn_sequences(turns))) == plain(convs)


def test_odd_turns(spark):
    rows = [(1, None, None, None, 5), (1, 1, "user", "a", 5), (1, 1, "user", "a", 5), (2, None, "", "", 6), (3, 4, "user", "b" * 50_000, 0),
            (None, 1, "user", "left out", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, sizes int")
    convs = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("user", "b" * 50_000)]}
    assert rows_of(prefix_trie.prefix_trie(prefix_trie.turn_sequences(turns))) == plain(convs)


def test_conversations_without_turns_and_none_at_all(spark):
    schema = "conv_id long, path binary, sizes array<int>"
    some = spark.createDataFrame([(5, bytearray(), []), (4, bytearray(), [])], schema)
    assert rows_of(prefix_trie.prefix_trie(some)) == plain({5: [], 4: []})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []


def test_range_minimum():
    values = np.random.default_rng(2).integers(0, 9, 37)
    table = prefix_trie.RangeMinimum(values)
    i, j = np.triu_indices(38, 1)
    assert table.of(i, j).tolist() == [values[a:b].min() for a, b in zip(i, j)]
