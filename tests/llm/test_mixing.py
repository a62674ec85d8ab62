from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import mixing
from tests.llm.helpers import clashing, documents


@pytest.mark.parametrize(("sizes", "weights"), [
    ({"a": 70, "b": 30, "c": 20}, {"a": 5, "b": 3, "c": 2}),
    ({"a": 90, "b": 11, "c": 1, "d": 40}, {"a": 7, "b": 2, "c": 2, "d": 13}),
    ({"a": 5}, {}),
])
def test_every_source_stays_within_a_block_of_its_share(spark, sizes, weights):
    rows = [(i, "", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = documents(spark, rows)
    found = mixing.interleaved(docs, "source", mixing.listed_weights(weights), "doc_id", block_rows=1).collect()
    assert sorted(r.turn for r in found) == list(range(len(rows)))
    assert {r.row.doc_id for r in found} == {i for i, _, _ in rows}
    order = [r.source for r in sorted(found, key=lambda r: r.turn)]
    total = sum(weights.get(s, 1) for s in sizes)
    # While no source has ended, shares are exact to less than one block.
    first_end = min(n // weights.get(s, 1) for s, n in sizes.items()) * total
    done = dict.fromkeys(sizes, 0)
    for turn, source in enumerate(order[:first_end], 1):
        done[source] += 1
        assert all(abs(done[s] - turn * weights.get(s, 1) / total) < 1 for s in sizes)


def earliest_deadline_first(sizes: dict[str, int], weights: dict[str, int]) -> list[str]:
    """A plain scheduler of one-row blocks, period by period."""
    left, order = dict(sizes), []
    while any(left.values()):
        quota = {s: min(left[s], weights[s]) for s in sizes if left[s]}
        length, done = sum(quota.values()), dict.fromkeys(quota, 0)
        for turn in range(length):
            free = [s for s in quota if done[s] < quota[s] and done[s] * length // quota[s] <= turn]
            source = min(free, key=lambda s: (-(-(done[s] + 1) * length // quota[s]), quota[s]))
            done[source] += 1
            order.append(source)
        for s in quota:
            left[s] -= quota[s]
    return order


def test_the_earliest_deadline_comes_first(spark):
    # No two sources ever have equally many turns in a period.
    sizes, weights = {"a": 1300, "b": 211, "c": 12, "d": 150}, {"a": 601, "b": 60, "c": 2, "d": 23}
    rows = [(i, "", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    found = mixing.interleaved(
        documents(spark, rows), "source", mixing.listed_weights(weights), "doc_id", block_rows=1).collect()
    assert [r.source for r in sorted(found, key=lambda r: r.turn)] == earliest_deadline_first(sizes, weights)


def test_a_large_source_keeps_its_weight_beside_a_thousand_small_ones(spark):
    sources = spark.range(1001).selectExpr(
        "CAST(id AS string) AS source", "IF(id = 0, 500000L, 1000L) AS rows").withColumn(
        "weight", mixing.share_weights(0.5)).withColumn("blocks", F.expr("(rows + 15) div 16"))
    weights = {r.source: r.weight for r in sources.collect()}
    assert weights["0"] / weights["1"] == pytest.approx(500**0.5, rel=0.05)
    spans = mixing.like_periods(sources)
    turns = mixing.turn_pattern(sources, spans).filter("first_period = 0").orderBy("turn").collect()
    total = sum(weights.values())
    assert [r.turn for r in turns] == list(range(total))
    done = dict.fromkeys(weights, 0)
    for turn in turns:
        share = weights[turn.source] / total
        # A source is furthest from its share just before and after its turns.
        assert abs(done[turn.source] - turn.turn * share) < 1
        done[turn.source] += 1
        assert abs(done[turn.source] - (turn.turn + 1) * share) < 1
    assert done == weights


def test_blocks_are_whole_and_rows_keep_their_columns(spark):
    rows = [(i, "t", [None, "a", "b"][i % 3] if i < 60 else "a") for i in range(200)] + [(7, "t", "a"), (None, None, None)]
    docs = clashing(documents(spark, rows))
    report = mixing.mix_report(docs, "source", mixing.share_weights(0.5))
    blocks = report.groupBy("turn").agg(
        F.count_distinct(F.struct("source", "block")).alias("blocks"), F.count("*").alias("n"), F.max("place").alias("last")
    ).collect()
    assert all(b.blocks == 1 and b.n == b.last + 1 <= mixing.BLOCK_ROWS for b in blocks)
    assert sorted(b.turn for b in blocks) == list(range(len(blocks)))
    mixed = mixing.mix(docs, "source", mixing.share_weights(0.5))
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_empty_table(spark):
    assert mixing.mix_report(documents(spark, []), "source", mixing.share_weights(0.5)).count() == 0
