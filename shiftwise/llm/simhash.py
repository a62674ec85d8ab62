"""SimHash near-duplicate groups.

Each text becomes a 64-bit fingerprint: its word shingles are hashed with
XXH64, and a fingerprint bit is 1 when more than half of the hashes set it.
Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked texts form groups.

Links are searched by the generalised pigeonhole principle.  The 64 bits are
split into parts, and part i gets a threshold t_i such that the t_i + 1 add up
to max_bits + 1.  Two linked fingerprints then differ in at most t_i bits of
some part i, so looking up every value within t_i bits of a fingerprint's part
finds them all.  Correlated bits share a part, which keeps the parts'
values spread out, and the thresholds are those with the fewest expected
candidates over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.batches import small
from shiftwise.llm.components import connected_components
from shiftwise.llm.exact_dedup import without_ids
from shiftwise.llm.storage import save
from shiftwise.llm.text import column

SEED = 42


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included.

    A-Z count as a-z and words are joined by one space.  A text with fewer
    words is one shingle; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    return np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: 1 - words or None].tolist(), ends[words - 1:].tolist())],
        np.uint64,
    )


_LANES = np.uint64(0x0101010101010101)
_CHUNK = 255  # sums of 0/1 bytes over this many rows fit in one byte


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes`` (0 for none)."""
    if not len(hashes):
        return 0
    starts = np.arange(0, len(hashes), _CHUNK)
    result = 0
    for shift in range(8):
        # Byte b of a lane sum counts bit 8 * b + shift.
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)).tolist():
            result |= 1 << (8 * byte + shift)
    return result


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [majority_bits(shingle_hashes(t.as_py(), words)) for t in batch.column(1)]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).mapInArrow(
        each, "doc_id long, fingerprint long"
    )


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many set both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for first in range(0, len(values), 10_000):
                part = values[first:first + 10_000]
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                bits = bits.astype(np.float32)
                both += bits.T @ bits
        high, low = np.tril_indices(64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(high), pa.array(low), pa.array(both[high, low].astype(np.int64))], ["high", "low", "both"]
        )

    sums = prints.select("fingerprint").mapInArrow(count, "high long, low long, both long")
    both = np.zeros((64, 64))
    for high, low, n in sums.groupBy("high", "low").agg(F.sum("both")).collect():  # 2,080 rows at any size
        both[high, low] = both[low, high] = n
    return prints.count(), both


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[int]:
    """Split the bits into ``parts`` masks of about equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, masks = list(range(64)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        chosen = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(chosen[0])
        while len(chosen) < size:
            chosen.append(max(free, key=lambda b: related[b, chosen].sum()))
            free.remove(chosen[-1])
        masks.append(sum(1 << b for b in chosen))
    return masks


def same_part_pairs(prints: DataFrame, masks: list[int]) -> list[float]:
    """For each mask, the number of ordered pairs of fingerprints that agree on its bits."""
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("value"))
        for i, m in enumerate(masks)
    ])).alias("key")
    sizes = prints.select(keys).groupBy("key.part", "key.value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = dict(sizes.groupBy("part").agg(F.sum(F.col("n") * F.col("n"))).collect())
    return [pairs.get(i, 0.0) for i in range(len(masks))]


def _differing(share: np.ndarray, mask: int, most: int) -> np.ndarray:
    """How much likelier than agreement on a mask's bits it is to differ in at
    most 0, 1, ... ``most`` of them, taking the bits as independent."""
    chance = np.r_[1.0, np.zeros(most)]
    for bit in range(64):
        if mask >> bit & 1:
            differ = 2 * share[bit] * (1 - share[bit])
            chance = chance * (1 - differ) + np.r_[0.0, chance[:-1]] * differ
    return np.cumsum(chance) / max(chance[0], 1e-300)


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Thresholds of the parts whose costs add up to the least.

    ``costs[i][u]`` is the cost of giving part i ``u`` of the ``units``; a part
    with u units gets threshold u - 1, and one without is not searched.
    """
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * units
    for cost in costs:
        best = [
            min((best[total - u][0] + cost[u], best[total - u][1] + [u - 1]) for u in range(total + 1))
            for total in range(units + 1)
        ]
    return best[units]


def plan_search(prints: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """The (mask, threshold) pairs to search, chosen over the whole table."""
    n, both = bit_statistics(prints)
    share = np.diag(both) / max(n, 1)
    # With fewer parts their values are longer, so that large tables have
    # fewer candidates for each lookup, at the price of more lookups.
    layouts = [correlated_parts(n, both, parts) for parts in range(max(1, (max_bits + 2) // 2), max_bits + 2)]
    pairs = iter(same_part_pairs(prints, [m for masks in layouts for m in masks]))
    plans = []
    for masks in layouts:
        costs = []
        for mask in masks:
            agreeing, width = next(pairs), mask.bit_count()
            candidates = agreeing * _differing(share, mask, max_bits)
            lookups = np.cumsum([n * comb(width, t) for t in range(max_bits + 1)])
            costs.append([0.0, *(candidates + lookups).tolist()])
        cost, thresholds = allocate(costs, max_bits + 1)
        plans.append((cost, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]))
    return min(plans)[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bits: int, crowd: int | None = None) -> DataFrame:
    """Links (a, b) between the ``node`` values of distinct fingerprints that
    differ in at most ``max_bits`` bits.

    Fingerprints that share a part's value are compared in pairs, unless more
    than ``crowd`` share it (default: where comparing costs more than
    ``masked_links``).  In a crowd only enough links are returned to connect
    what is linked.
    """
    plan = plan_search(prints, max_bits)
    parts, lookups = [], []
    for i, (mask, threshold) in enumerate(plan):
        parts.append(F.struct(F.lit(i).alias("part"), F.lit(_signed(mask)).alias("mask")))
        bits = [1 << b for b in range(64) if mask >> b & 1]
        for size in range(threshold + 1):
            lookups += [
                F.struct(F.lit(i).alias("part"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(sum(c))).alias("flip"))
                for c in combinations(bits, size)
            ]
    stored = prints.select("node", "fingerprint", F.explode(F.array(*parts)).alias("p")).select(
        F.col("p.part").alias("part"),
        F.col("fingerprint").bitwiseAND(F.col("p.mask")).alias("value"),
        F.col("node").alias("a"),
        F.col("fingerprint").alias("stored"),
    )
    wanted = prints.select("node", "fingerprint", F.explode(F.array(*lookups)).alias("p")).select(
        F.col("p.part").alias("part"),
        F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value"),
        F.col("node").alias("b"),
        F.col("fingerprint").alias("wanted"),
    )
    close = F.bit_count(F.col("stored").bitwiseXOR(F.col("wanted"))) <= max_bits
    crowded = save(
        stored.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > (crowd or comb(64, max_bits))).select("part", "value"),
        "crowded-values",
    )
    pairs = stored.join(wanted, ["part", "value"]).filter(close & (F.col("a") < F.col("b"))).select("a", "b")
    if crowded.isEmpty():
        return pairs
    stored = stored.join(crowded, ["part", "value"], "left_anti")
    pairs = stored.join(wanted, ["part", "value"]).filter(close & (F.col("a") != F.col("b"))).select("a", "b")
    members = wanted.join(crowded, ["part", "value"], "left_semi")
    members = members.select(F.col("b").alias("node"), F.col("wanted").alias("fingerprint")).distinct()
    return pairs.union(masked_links(members, max_bits))


def masked_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits.

    For each choice of ``max_bits`` bits, fingerprints that agree on all others
    are linked to the first of them; at most 2 ** max_bits can.  The work is in
    proportion to the fingerprints, however close they lie.
    """
    masks = F.array(*[F.lit(_signed(sum(1 << b for b in c))) for c in combinations(range(64), max_bits)])
    rest = F.col("fingerprint").bitwiseAND(F.bitwise_not("mask"))
    near = prints.select("node", "fingerprint", F.explode(masks).alias("mask")).groupBy("mask", rest.alias("rest")).agg(
        F.collect_list("node").alias("nodes")
    )
    return near.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a < b").distinct()




def near_groups(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id that a document reaches over links,
    itself included.  Null and empty texts have fingerprint zero and link like
    any other.  Rows that repeat an id are one document in the graph; rows
    without an id get a fingerprint, and the component of their equals.
    """
    prints = save(fingerprints(docs, words, id_col, text_col), "fingerprints")
    # Equal fingerprints are one node, named by their smallest id.
    nodes = save(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    components = connected_components(near_links(nodes.filter("node IS NOT NULL"), max_bits))
    named = nodes.join(components, "node", "left").select(
        F.col("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    # Read back from storage, so that a fingerprint with very many rows is split.
    named = save(named, "fingerprint-components")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows without an id always stay.
    """
    groups = near_groups(docs, words, max_bits, id_col, text_col)
    return without_ids(docs, groups.filter("doc_id <> component_id").select("doc_id"), id_col)
