"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has two long columns, a and b, in any order and repetition.
    Nodes that are their own component's smallest are left out.  Each round
    moves every node's links to the smallest of its neighbours, first for the
    larger neighbours and then for the smaller ones, until every node links
    to its component's smallest node only; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = save(
        links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = save(_link_smaller(_link_larger(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest one."""
    smallest = (
        edges.select(F.col("low").alias("node"), F.col("low").alias("near"))
        .union(edges.select("high", "low"))
        .groupBy("node")
        .agg(F.min("near").alias("smallest"))
    )
    # Read back from storage, so that a node with very many links is split.
    smallest = save(smallest, "smallest-neighbours")
    return edges.join(smallest, F.col("low") == F.col("node")).select("high", F.col("smallest").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest one."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "high").filter("low > smallest").select(F.col("low").alias("high"), "smallest")
    return moved.union(smallest).select("high", F.col("smallest").alias("low")).distinct()


def _signature(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())
