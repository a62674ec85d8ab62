"""What conversations have in common: a trie of their turns.

Every distinct beginning of a conversation is a node.  Conversations are sorted
by their turns and cut into shards; each shard builds a double-array trie over
the turns it has.  Only the beginnings of the conversations on either side of a
cut can lie in several shards, so these few nodes are all there is to merge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.storage import save
from shiftwise.llm.text import column, whole

# Turns and conversations that one shard holds, about.
SHARD_ROWS = 200_000
KEY_DIGITS = 32

PART_SCHEMA = (
    "node string, shared boolean, parent string, shard int, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends array<long>"
)


class Trie(NamedTuple):
    """``nodes``: node, conv_id (the smallest of its conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_bytes.

    ``ends``: which conversations end at a node, as node, shard and conv_ids;
    those of one node ascend from shard to shard.
    """

    nodes: DataFrame
    ends: DataFrame


class DoubleArray:
    """A trie of number sequences in two arrays; state 0 is the root.

    The number n leads from state s to the state base[s] + n, if check has s there.
    """

    FREE, ROOT = -1, -2
    TRIES = 50

    def __init__(self, paths: list[list[int]]):
        """``paths`` are sorted and distinct."""
        self.base, self.check, self.lowest = [0], [self.ROOT], 1
        work = [(0, 0, len(paths), 0)]
        while work:
            state, first, last, depth = work.pop()
            first += len(paths[first]) == depth  # the path that ends here comes first
            children: dict[int, int] = {}
            for i in range(first, last):
                children.setdefault(paths[i][depth], i)
            if children:
                self.base[state] = base = self._room(list(children))
                for child, start, end in zip(children, children.values(), [*children.values(), last][1:]):
                    self.check[base + child] = state
                    work.append((base + child, start, end, depth + 1))

    def _room(self, children: list[int]) -> int:
        """A base with free states for all children; after some tries, beyond all states there are."""
        while self.lowest < len(self.check) and self.check[self.lowest] != self.FREE:
            self.lowest += 1
        for place in count(self.lowest):
            place = place if place < self.lowest + self.TRIES else len(self.check)
            base = place - children[0]
            if all(base + c >= len(self.check) or self.check[base + c] == self.FREE for c in children):
                more = base + children[-1] + 1 - len(self.check)
                self.base += [0] * more
                self.check += [self.FREE] * more
                return base
        raise AssertionError("states beyond the last are free")

    def walk(self, path: Sequence[int]) -> list[int]:
        """The states of the path's beginnings, as far as there are any."""
        states = [0]
        for number in path:
            state = self.base[states[-1]] + number
            if number < 0 or not 0 <= state < len(self.check) or self.check[state] != states[-1]:
                break
            states.append(state)
        return states


def _keys(path: str) -> np.ndarray:
    return np.frombuffer(path.encode(), f"S{KEY_DIGITS}")


def _beginnings(path: str) -> Iterator[str]:
    """An id for each beginning of a path, the empty one first."""
    state = sha256()
    yield state.hexdigest()
    for first in range(0, len(path), KEY_DIGITS):
        state.update(path[first:first + KEY_DIGITS].encode())
        yield state.hexdigest()


def _shard_nodes(shard: int, conversations: pa.Table, before: str | None, after: str | None) -> pa.Table:
    """A shard's part of every node (PART_SCHEMA).

    ``before`` is the last path of the shard before and ``after`` the first one
    of the shard after.  What must count once for the whole trie is counted by
    the first shard that has the node, and leaves by the last one.
    """
    conversations = conversations.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    every, ids = conversations["path"].to_pylist(), conversations["conv_id"].to_numpy()
    firsts = [i for i, path in enumerate(every) if not i or path != every[i - 1]]
    paths, copies = [every[i] for i in firsts], np.diff([*firsts, len(every)])
    # Dense numbers for the turns of this shard, in the order of their keys.
    turns, numbers = np.unique(np.concatenate([_keys(path) for path in paths]), return_inverse=True)
    lengths = np.array([len(path) // KEY_DIGITS for path in paths])
    offsets = np.r_[0, np.cumsum(lengths)]
    trie = DoubleArray([numbers[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])])
    base, check = np.array(trie.base), np.array(trie.check)

    sizes = conversations["sizes"].take(pa.array(firsts)).combine_chunks().flatten().to_numpy()
    n_convs, n_bytes, depth = (np.zeros(len(base), np.int64) for _ in range(3))
    smallest = np.full(len(base), np.iinfo(np.int64).max)
    at, levels = np.zeros(len(paths), np.int64), []
    for step in range(lengths.max() + 1):
        here = np.flatnonzero(lengths >= step)
        if step:
            turn = offsets[here] + step - 1
            at[here] = base[at[here]] + numbers[turn]
            n_bytes[at[here]] = sizes[turn]
        np.add.at(n_convs, at[here], copies[here])
        np.minimum.at(smallest, at[here], ids[firsts][here])
        depth[at[here]] = step
        levels.append(np.unique(at[here]))

    def beginnings_of(path: str | None) -> dict[int, str]:
        """The states that a neighbour's path also has, with their ids."""
        if path is None:
            return {}
        keys = _keys(path)
        known = np.minimum(np.searchsorted(turns, keys), max(0, len(turns) - 1))
        same = turns[known] == keys if len(turns) else np.zeros(len(keys), bool)
        return dict(zip(trie.walk(np.where(same, known, -1).tolist()), _beginnings(path)))

    earlier, later = beginnings_of(before), beginnings_of(after)
    first_here = np.ones(len(base), np.int64)
    first_here[list(earlier)] = 0
    leaves = np.ones(len(base), np.int64)
    leaves[check[check >= 0]] = 0
    leaves[list(later)] = 0
    saved = (n_convs - first_here) * n_bytes
    n_children = np.zeros(len(base), np.int64)
    for states in reversed(levels[1:]):
        np.add.at(n_children, check[states], first_here[states])
        np.add.at(leaves, check[states], leaves[states])
        np.add.at(saved, check[states], saved[states])

    shared = earlier | later
    states = np.concatenate(levels)
    parents = check[states]
    ends = {state: ids[first:first + n] for state, first, n in zip(at.tolist(), firsts, copies.tolist())}
    return pa.table({
        "node": [shared.get(state, f"{shard}-{state}") for state in states.tolist()],
        "shared": pa.array([state in shared for state in states.tolist()]),
        "parent": pa.array([shared.get(parent) for parent in parents.tolist()], pa.string()),
        "shard": pa.array([shard] * len(states), pa.int32()),
        "depth": depth[states],
        "conv_id": smallest[states],
        "parent_conv_id": pa.array(smallest[np.maximum(parents, 0)], mask=parents < 0),
        "n_convs": n_convs[states],
        "n_children": n_children[states],
        "n_leaves": leaves[states],
        "saved_bytes": saved[states],
        "ends": pa.array([ends.get(state, ()) for state in states.tolist()], pa.list_(pa.int64())),
    })


def _sorted_conversations(turns: DataFrame, values: Sequence[Column], size: Column) -> DataFrame:
    """conv_id, path (a key for each turn), sizes and shard, cut by path."""
    lengths = F.concat_ws(",", *[F.octet_length(value) for value in values])
    key = F.substring(F.sha2(F.concat(lengths, F.lit(":"), *values), 256), 1, KEY_DIGITS)
    turn = F.struct("place", key.alias("key"), size.cast("long").alias("size"))
    whole_conversations = save(
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), turn))).alias("turns"))
        .select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.size").alias("sizes")),
        "conversations",
    )
    rows = whole_conversations.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    return save(
        whole_conversations.repartitionByRange(rows // SHARD_ROWS + 1, "path", "conv_id")
        .withColumn("shard", F.spark_partition_id()),
        "sorted-conversations",
    )


def prefix_trie(turns: DataFrame, id_col: str = "conv_id", place_col: str = "turn",
                value_cols: Sequence[str] = ("role", "text"), size_col: str = "text") -> Trie:
    """The trie of all conversations, from one row per turn.

    Turns are equal if all of ``value_cols`` are; null counts as empty.  A
    conversation's turns are in the order of ``place_col``, and among equal places
    in that of a hash.  A row without a place adds its conversation, but no turn;
    rows without a conversation are left out.  An empty table has no nodes.

    saved_bytes is what storing each node's last turn once, instead of for every
    conversation, saves in a node's whole subtree, by the size of ``size_col`` in
    UTF-8.  A conversation's keys, 32 bytes a turn, must fit in one row.
    """
    rows = turns.filter(column(id_col).isNotNull()).select(
        column(id_col).cast("long").alias("conv_id"), column(place_col).alias("place"),
        *[whole(name).cast("string").alias(f"value_{i}") for i, name in enumerate(value_cols)],
        F.octet_length(whole(size_col)).alias("size"),
    )
    values = [F.col(f"value_{i}") for i in range(len(value_cols))]
    conversations = _sorted_conversations(rows, values, F.col("size"))
    in_turn = Window.orderBy("shard")  # one row for each shard
    neighbours = conversations.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_turn).alias("before"), F.lead("first").over(in_turn).alias("after")
    )

    def nodes_of(key: tuple[pa.Scalar], shard: pa.Table, beside: pa.Table) -> pa.Table:
        return _shard_nodes(key[0].as_py(), shard, beside["before"][0].as_py(), beside["after"][0].as_py())

    parts = save(
        conversations.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(nodes_of, PART_SCHEMA),
        "node-parts",
    )
    sums = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    merged = save(
        parts.filter("shared").groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in sums],
        ),
        "shared-nodes",
    )
    nodes = parts.filter("NOT shared").select("parent_conv_id", *merged.columns).unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    return Trie(
        nodes.join(parents, "parent", "left").select(
            "node", "conv_id", "depth", F.coalesce("shared_conv_id", "parent_conv_id").alias("parent_conv_id"), *sums
        ),
        parts.filter(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids")),
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """node and digest: the SHA-256 of the ids of the conversations that end at it, joined by commas.

    The ids are hashed as they pass, so a node may have any number of them.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            found = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node not in (None, name):
                    found.append((node, state.hexdigest()))
                state = state if node == name else sha256()
                state.update(("," * (node == name) + ",".join(map(str, ids.as_py()))).encode())
                node = name
            yield _digest_batch(found)
        if node is not None:
            yield _digest_batch([(node, state.hexdigest())])

    in_order = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "conv_ids")
    return in_order.mapInArrow(each, "node string, digest string")


def _digest_batch(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"node": node, "digest": digest} for node, digest in rows],
        pa.schema([("node", pa.string()), ("digest", pa.string())]),
    )
