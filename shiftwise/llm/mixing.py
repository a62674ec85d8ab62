"""Interleaving sources to target weights.

Documents are dealt out in blocks of one source each.  Within a period of as
many turns as the weights add up to, the n-th block of a source that has q of
the T turns may go at turn n * T / q at the earliest and must be placed by
turn (n + 1) * T / q; among the blocks that may go, the one with the earliest
deadline does (Pfair scheduling).  So at every turn each source is less than
one block away from its exact share.

Nothing is dropped or repeated: when a source ends, the others share its turns
in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.storage import save
from shiftwise.llm.text import column

BLOCK_ROWS = 16
# Turns that a source has in a period on average: the precision of weights that are shares.
TURNS_PER_SOURCE = 20

# The kind and block of each turn, from the columns kinds (quota, members) and
# length.  Turns are gathered in runs, as each array that grows is copied.
# An aggregate over a single value only names that value, to use it twice.
NO_TURNS = "CAST(array() AS array<struct<kind: int, nth: bigint>>)"
TURN_RUN = 500
EARLIEST_DEADLINES = f"""
    aggregate(
      sequence(0L, (length - 1) div {TURN_RUN}),
      named_struct('done', transform(kinds, k -> 0L), 'turns', {NO_TURNS}),
      (past, run) -> aggregate(
        array(aggregate(
          sequence(run * {TURN_RUN}, least(length, (run + 1) * {TURN_RUN}) - 1),
          named_struct('done', past.done, 'turns', {NO_TURNS}),
          (state, turn) -> aggregate(
            array(array_min(transform(kinds, (k, i) ->
              CASE WHEN state.done[i] < k.quota * k.members
                    AND state.done[i] * length div (k.quota * k.members) <= turn
                   THEN struct(((state.done[i] + 1) * length + k.quota * k.members - 1)
                               div (k.quota * k.members) AS deadline, i AS kind) END))),
            state,
            (s, next) -> named_struct(
              'done', transform(s.done, (d, i) -> IF(i = next.kind, d + 1, d)),
              'turns', concat(s.turns, array(named_struct('kind', next.kind, 'nth', s.done[next.kind]))))))),
        past,
        (p, added) -> named_struct('done', added.done, 'turns', concat(p.turns, added.turns)))
    ).turns"""


def share_weights(exponent: float) -> Column:
    """Weights by size: a source's turns are proportional to rows ** exponent.

    1 keeps the sources' own shares; smaller exponents favour small sources.
    An average source gets ``TURNS_PER_SOURCE`` turns and each at least one, so
    rounding moves no more than a share of 1 / TURNS_PER_SOURCE of all turns.
    Weights have two significant digits, so many sources share few weights.
    """
    scaled = F.pow(F.col("rows").cast("double"), F.lit(exponent))
    average = F.avg(scaled).over(Window.partitionBy(F.lit(0)))  # one row for each source
    turns = F.greatest(F.lit(1.0), TURNS_PER_SOURCE * scaled / average)
    digit = F.greatest(F.lit(1.0), F.pow(F.lit(10.0), F.floor(F.log10(turns)) - 1))
    return (F.round(turns / digit) * digit).cast("long")


def listed_weights(weights: Mapping[str, int], other: int = 1) -> Column:
    """Whole-number weights by source name; sources not listed get ``other``."""
    weight = F.lit(other)
    for source, value in weights.items():
        weight = F.when(F.col("source") == source, F.lit(value)).otherwise(weight)
    return weight.cast("long")


def last_at_most(starts: list[int], value: str) -> str:
    """SQL for the position, from 0, of the last of the ascending ``starts`` that is at most ``value``."""
    listed = f"array({', '.join(f'{s}L' for s in starts)})"
    halvings = len(starts).bit_length()
    return f"""aggregate(sequence(1, {halvings}), struct(0 AS low, {len(starts)} AS high),
        (s, step) -> IF(s.high - s.low <= 1, s,
                        IF({listed}[shiftright(s.low + s.high, 1)] <= {value},
                           struct(shiftright(s.low + s.high, 1) AS low, s.high AS high),
                           struct(s.low AS low, shiftright(s.low + s.high, 1) AS high)))).low"""


def like_periods(sources: DataFrame) -> list[int]:
    """First periods of the spans in which all periods are alike: at most two per source, and period 0."""
    ends = sources.selectExpr(
        "explode(array(0L, blocks div weight, (blocks + weight - 1) div weight)) AS first_period"
    )
    return [r.first_period for r in ends.distinct().orderBy("first_period").collect()] or [0]


def turn_pattern(sources: DataFrame, spans: list[int]) -> DataFrame:
    """Which block of which source has each turn of a period, for each span of like periods.

    ``sources`` has a row per source: source, weight, blocks.  Sources with as
    many turns in the period take turns among themselves; the earliest deadline
    only decides between such groups.  A group stays within a block of its
    share, so with k members each of them stays within a block of its own.
    Returns first_period, source, nth (block in the period) and turn (of the
    span's first period), length (turns per period).
    """
    quotas = sources.selectExpr(
        "source", "weight", "blocks",
        f"explode(slice(array({', '.join(f'{s}L' for s in spans)}), 1, "
        f"1 + {last_at_most(spans, '((blocks - 1) div weight)')})) AS first_period",
    ).withColumn("quota", F.expr("least(weight, blocks - first_period * weight)"))
    members = quotas.select(
        "first_period", "quota", "source",
        (F.row_number().over(Window.partitionBy("first_period", "quota").orderBy("source")) - 1).alias("member"),
    )
    in_order = Window.partitionBy(F.lit(0)).orderBy("first_period")  # one row for each span
    periods = (
        quotas.groupBy("first_period", "quota").agg(F.count(F.lit(1)).alias("members"))
        .groupBy("first_period")
        .agg(F.sort_array(F.collect_list(F.struct("quota", "members"))).alias("kinds"),
             F.sum(F.col("quota") * F.col("members")).alias("length"))
        .withColumn("turns", F.col("length") * (F.lead("first_period").over(in_order) - F.col("first_period")))
        .withColumn("start", F.coalesce(
            F.sum("turns").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    turns = (
        periods.repartition("first_period")
        .selectExpr("first_period", "kinds", "start", "length",
                    f"posexplode({EARLIEST_DEADLINES}) AS (turn, block)")
        .selectExpr(
            "first_period", "kinds[block.kind].quota AS quota", "start + turn AS turn", "length",
            "block.nth % kinds[block.kind].members AS member", "block.nth div kinds[block.kind].members AS nth",
        )
    )
    return turns.join(members, ["first_period", "quota", "member"]).select(
        "first_period", "source", "nth", "turn", "length")


def interleaved(docs: DataFrame, source_col: str, weight: Column, order_col: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with its ``turn`` and ``place`` in the turn's block.

    Rows of a source are taken in the order of a hash of ``order_col``.  Rows
    with a null source form one source; equal rows keep no order among
    themselves.  ``weight`` is a whole number of 1 or more computed from the
    columns source and rows of the table of sources.
    """
    n = docs.count()
    # Rows are numbered bucket by bucket.  With the square root of the rows as
    # the number of buckets, no task sorts many rows or many buckets.
    buckets = max(1, ceil(sqrt(n)))
    rows = docs.select(
        column(source_col).cast("string").alias("source"),
        F.xxhash64(column(order_col)).alias("order"),
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
    ).withColumn("bucket", F.pmod(F.col("order"), F.lit(buckets)))
    sizes = save(rows.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("size")), "source-buckets")
    sources = save(
        sizes.groupBy("source").agg(F.sum("size").alias("rows"))
        .withColumn("weight", weight)
        .withColumn("blocks", F.expr(f"(rows + {block_rows - 1}) div {block_rows}")),
        "sources",
    )
    spans = like_periods(sources)
    pattern = save(turn_pattern(sources, spans), "turn-pattern")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = save(
        sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(sources.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")))
        .select(F.col("source").alias("named"), F.col("bucket").alias("numbered"), "offset", "weight"),
        "bucket-offsets",
    )
    within = Window.partitionBy("source", "bucket").orderBy("order")
    placed = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, F.col("source").eqNullSafe(F.col("named")) & (F.col("bucket") == F.col("numbered")))
        .withColumn("rank", F.col("rank") + F.col("offset"))
        .withColumn("block", F.expr(f"rank div {block_rows}"))
        .withColumn("period", F.expr("block div weight"))
        .withColumn("span", F.expr(f"array({', '.join(f'{s}L' for s in spans)})[{last_at_most(spans, 'period')}]"))
        .select("source", "row", "block", "period", "span", F.expr("block % weight AS nth_block"),
                F.expr(f"rank % {block_rows} AS place"))
    )
    turns = pattern.withColumnRenamed("source", "turn_source")
    return placed.join(
        turns,
        F.col("source").eqNullSafe(F.col("turn_source"))
        & (F.col("span") == F.col("first_period"))
        & (F.col("nth_block") == F.col("nth")),
    ).select(
        "row", "source", "block",
        (F.col("turn") + (F.col("period") - F.col("span")) * F.col("length")).alias("turn"),
        F.col("place").cast("int").alias("place"),
    )


def mix_report(docs: DataFrame, source_col: str, weight: Column, id_col: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, source, block (of the source), turn, place."""
    narrow = docs.select(column(id_col).alias("doc_id"), column(source_col).alias("source"))
    return interleaved(narrow, "source", weight, "doc_id").select("row.doc_id", "source", "block", "turn", "place")


def numbered(docs: DataFrame, source_col: str, weight: Column, place_col: str, id_col: str = "doc_id",
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All documents with their place in the mixed order as the column ``place_col``; no two share one.

    A column of this name that the documents already have is replaced.
    """
    docs = docs.drop(place_col)
    place = F.col("turn") * block_rows + F.col("place")
    return interleaved(docs, source_col, weight, id_col, block_rows).select("row.*", place.alias(place_col))


def mix(docs: DataFrame, source_col: str, weight: Column, id_col: str = "doc_id") -> DataFrame:
    """All documents in mixed order: written out, the files hold them turn by turn."""
    return (
        interleaved(docs, source_col, weight, id_col)
        .repartitionByRange("turn", "place")
        .sortWithinPartitions("turn", "place")
        .select("row.*")
    )
