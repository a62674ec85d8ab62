"""A manifest of hashes that shows whether a document is still the one that was recorded.

Every document is a leaf, the hash of its columns.  The leaves of a source, in
the order of the documents' ids, form a tree in which every RUN nodes have one
parent; the roots of the sources, in their order, form another tree, whose root
stands for the whole dataset.  A document's proof has all that is needed to
compute this root from the document alone.

Trees are cut into subtrees of SUBTREE nodes.  Their roots are the nodes of the
next tier, which is cut again, until one root is left.  Proofs come back down
the same way: each block of subtrees meets the proofs of its subtrees' roots,
and continues them to its own nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.storage import save
from shiftwise.llm.text import column

RUN = 16
LEVELS = 3  # of a subtree
SUBTREE = RUN ** LEVELS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# start identifies a tree: the place of its first leaf in the whole table.
ROOT_SCHEMA = "start long, size long, place long, hash string"
PROOF_SCHEMA = "start long, place long, proof string, root string"
VERDICT_SCHEMA = "doc_id string, leaf string, subroot string, proof string, folded string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(columns: Sequence[Column]) -> Column:
    """The hash of some values, each with its length in bytes, so that no two rows look alike."""
    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(sized, columns)), 256)


def fold(node: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for run in proof.split("/") if proof else ():
        node = digest(run.replace("*", node))
    return node


def layers(nodes: list[str], size: int) -> list[list[str]]:
    """A subtree's nodes level by level, from ``nodes`` up to its root; ``size`` is that of its whole tree."""
    found = [nodes]
    while size > 1 and len(found) <= LEVELS:
        size = -(-size // RUN)
        found.append([digest("".join(found[-1][i:i + RUN])) for i in range(0, len(found[-1]), RUN)])
    return found


def proofs(levels: list[list[str]], above: str) -> list[str]:
    """The proof of each node at the bottom; ``above`` is that of the subtree's root.

    A proof has each level's run of nodes with * in the place of the node that it
    leads through; / stands between levels.
    """
    found = [above]
    for nodes in reversed(levels[:-1]):
        upper, found = found, []
        for parent, first in enumerate(range(0, len(nodes), RUN)):
            run = nodes[first:first + RUN]
            rest = "/" + upper[parent] if upper[parent] else ""
            found += ["".join([*run[:i], "*", *run[i + 1:]]) + rest for i in range(len(run))]
    return found


def _subtrees(nodes: pd.DataFrame) -> Iterator[tuple[int, int, int, pd.DataFrame]]:
    """Start, size and number of each subtree of a block, and its nodes in order."""
    nodes = nodes.assign(subtree=nodes.place // SUBTREE).sort_values(["start", "place"])
    for (start, subtree), rows in nodes.groupby(["start", "subtree"], sort=False):
        yield start, rows["size"].iloc[0], subtree, rows


def _roots(nodes: pd.DataFrame) -> pd.DataFrame:
    found = [
        (start, -(-size // SUBTREE), subtree, layers(rows.hash.tolist(), size)[-1][0])
        for start, size, subtree, rows in _subtrees(nodes)
    ]
    return pd.DataFrame(found, columns=["start", "size", "place", "hash"])


def _continued(nodes: pd.DataFrame, above: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, str]]:
    """The nodes of each subtree with their proofs, and the root of its whole tree."""
    columns = ["start", "place", "proof", "root"]
    known = {(start, place): found for start, place, *found in above[columns].itertuples(index=False)}
    for start, size, subtree, rows in _subtrees(nodes):
        proof, root = known[start, subtree]
        yield rows.assign(proof=proofs(layers(rows.hash.tolist(), size), proof)), root


def _node_proofs(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([rows.assign(root=root) for rows, root in _continued(nodes, above)])[["start", "place", "proof", "root"]]


def _verdicts(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    found = pd.concat([rows.assign(subroot=root) for rows, root in _continued(leaves, above)])
    found["folded"] = [fold(node, proof) for node, proof in zip(found.received, found.proof)]
    return found.rename(columns={"hash": "leaf"})[["doc_id", "leaf", "subroot", "proof", "folded"]]


def _block(subtree: str, tier: int) -> Column:
    """The block that a subtree belongs to; small trees that follow one another share one.

    It is the place of the subtree's first leaf in the whole table, in units of SUBTREE.
    """
    return F.expr(f"(start + ({subtree}) * {SUBTREE ** (tier + 1)}L) div {SUBTREE}")


def in_order(rows: DataFrame, *order: str, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with their ``place`` in this order, counted from 0 over the whole table.

    Finding the ranges reads only the columns of ``order``; ``ties`` then decide between equal rows.
    """
    numbered = save(
        rows.repartitionByRange(*order).sortWithinPartitions(*order, *ties).withColumn("number", F.monotonically_increasing_id()),
        "in-order",
    ).withColumn("part", F.shiftright("number", 33))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each partition.
    parts = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select("part", before.alias("before"))
    place = F.col("number").bitwiseAND((1 << 33) - 1) + F.col("before")
    return numbered.join(F.broadcast(parts), "part").select(*rows.columns, place.alias("place"))


def _tiers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes and all roots of subtrees above them, up to one for each tree; ``most`` is the largest size."""
    tiers = [nodes]
    while most > 1:
        grouped = tiers[-1].withColumn("block", _block(f"place div {SUBTREE}", len(tiers) - 1))
        tiers.append(save(grouped.groupBy("block").applyInPandas(_roots, ROOT_SCHEMA), "subtree-roots"))
        most = -(-most // SUBTREE)
    return tiers


def _meet(nodes: DataFrame, above: DataFrame, tier: int, join: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Every block of ``nodes`` together with the proofs of its subtrees."""
    nodes = nodes.withColumn("block", _block(f"place div {SUBTREE}", tier))
    above = above.withColumn("block", _block("place", tier))
    return nodes.groupBy("block").cogroup(above.groupBy("block")).applyInPandas(join, schema)


def verify(docs: DataFrame, received: Mapping[str, str], columns: Sequence[str] = COLUMNS, id_col: str = "doc_id",
           source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, leaf, subroot (its source's), root, proof and folded_root.

    ``columns`` are hashed in this order.  ``received`` names, for columns that
    came back from elsewhere, the column with what came back; folded_root follows
    from these values and the recorded proof, and equals root if they are unchanged.

    Nulls differ from empty values; rows without a source form a source, the first
    one.  Rows that share an id are ordered by their leaves.
    """
    same = F.lit(True)
    for name, other in received.items():
        same &= column(name).eqNullSafe(column(other))
    recorded = leaf([column(name) for name in columns])
    leaves = in_order(docs.select(
        column(id_col).cast("long").alias("doc_id"), column(source_col).cast("string").alias("tree"),
        recorded.alias("hash"),
        F.when(same, recorded).otherwise(leaf([column(received.get(name, name)) for name in columns])).alias("received"),
    ), "tree", "doc_id", ties=("hash", "received"))
    trees = save(leaves.groupBy("tree").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size")), "trees")
    nodes = save(
        leaves.join(trees.withColumnRenamed("tree", "name"), F.col("tree").eqNullSafe(F.col("name")))
        .select(F.col("doc_id").cast("string"), "hash", "received", "start", "size", (F.col("place") - F.col("start")).alias("place")),
        "leaves",
    )
    most, sources = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    tiers = _tiers(nodes, most)
    subroots = tiers[-1].select(F.col("start").alias("tree"), "hash")
    upper = _tiers(
        in_order(subroots, "tree").select(
            "tree", "hash", F.lit(0).cast("long").alias("start"), F.lit(sources).cast("long").alias("size"), "place"
        ),
        sources,
    )
    root = upper[-1].first()
    root = root.hash if root else None
    # From the root down to the sources, then to the documents.
    above = upper[-1].select("start", "place", F.lit("").alias("proof"), F.col("hash").alias("root"))
    for tier in reversed(range(len(upper) - 1)):
        above = save(_meet(upper[tier], above, tier, _node_proofs, PROOF_SCHEMA), "proofs")
    by_source = upper[0].select("tree", "hash", F.col("place").alias("source_place"))
    above = above.join(by_source, F.col("place") == F.col("source_place")).select(
        F.col("tree").alias("start"), F.lit(0).cast("long").alias("place"), "proof", F.col("hash").alias("root")
    )
    for tier in reversed(range(1, len(tiers) - 1)):
        above = save(_meet(tiers[tier], above, tier, _node_proofs, PROOF_SCHEMA), "proofs")
    return _meet(nodes, above, 0, _verdicts, VERDICT_SCHEMA).select(
        F.col("doc_id").cast("long"), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof", F.col("folded").alias("folded_root")
    )
