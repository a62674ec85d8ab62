"""The trie of conversations against one built by listing every beginning; all turns are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import conversation_trie
from shiftwise.llm.conversation_trie import DoubleArray, ends_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_nodes(conversations):
    """The nodes of {conv_id: [(role, text), ...]}, beginning by beginning."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for start, convs in members.items():
        below = [other for other in members if other[:len(start)] == start]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(start))
        leaf = lambda node: not any(len(other) == len(node) + 1 and other[:len(node)] == node for other in below)
        rows.append((
            min(convs), len(start), min(members[start[:-1]]) if start else -1, len(convs),
            sum(len(other) == len(start) + 1 for other in below), sum(map(leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


def found_nodes(trie):
    nodes = trie.nodes.join(ends_digests(trie.ends), "node", "left").collect()
    none = sha256().hexdigest()
    return sorted((
        r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
        r.saved_bytes, r.digest or none,
    ) for r in nodes)


def test_double_array_has_exactly_its_paths():
    rng = random.Random(1)
    for _ in range(200):
        paths = sorted({tuple(rng.choices(range(rng.randint(1, 9)), k=rng.randint(0, 6))) for _ in range(30)})
        trie = DoubleArray([list(p) for p in paths])
        starts = {p[:n] for p in paths for n in range(len(p) + 1)}
        states = {p: trie.walk(p) for p in starts}
        assert len({s[-1] for s in states.values()}) == len(starts)
        assert all(len(s) == len(p) + 1 for p, s in states.items())
        for _ in range(30):
            other = tuple(rng.choices(range(12), k=4))
            assert len(trie.walk(other)) - 1 == max(n for n in range(5) if other[:n] in starts)


@pytest.mark.parametrize("shard_rows", [5, 60, 200_000])
def test_equals_plain_nodes(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    said = [("user", "hi"), ("assistant", "hi"), ("", ""), ("user", "é, why?"), ("user", "x" * 3000), ("us", "erhi")]
    conversations = {c: rng.choices(said[:rng.randint(1, 6)], k=rng.randint(0, 5)) for c in rng.sample(range(9999), 120)}
    conversations |= {c: [("user", "hot"), ("assistant", "topic")] for c in range(10_000, 10_060)}
    conversations[20_000] = [("user", "on and on")] * 90
    rows = [(c, None, "ignored", "too") for c in conversations]
    rows += [(c, i, *(v or None for v in turn)) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).withColumns({"node": F.lit(1), "place": F.lit(2), "size": F.lit("s")})
    assert found_nodes(prefix_trie(turns)) == plain_nodes(conversations)


def test_without_turns(spark):
    assert found_nodes(prefix_trie(spark.createDataFrame([], TURNS))) == []
    root = found_nodes(prefix_trie(spark.createDataFrame([(3, None, None, None)], TURNS)))
    assert root == plain_nodes({3: []})
