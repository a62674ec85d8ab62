from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shiftwise.llm import simhash
from shiftwise.llm.components import connected_components
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose


def slow_fingerprint(text, n):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def near(prints, bits):
    ids = sorted(prints)
    return [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= bits]


def test_groups_equal_brute_force(spark):
    base = prose(7, 400).split()
    texts = list(ODD_TEXTS)
    for i in range(60):  # near copies: one or two words differ
        copy = list(base)
        for j in range(i % 3):
            copy[(37 * i + 11 * j) % len(copy)] = f"changed{i}"
        texts.append(" ".join(copy).title() if i % 7 == 0 else "\n".join(copy))
    rows = list(enumerate(texts))
    prints = {i: slow_fingerprint(text, 3) for i, text in rows}
    groups = components(prints, near(prints, 2))
    found = simhash.near_groups(documents(spark, rows), 3, 2).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (i, f"{prints[i]:016x}", groups[i]) for i in prints
    )
    assert len(set(groups.values())) < len(rows) - 30


def test_search_finds_every_link_for_every_threshold(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) & ~0xFF0F for _ in range(40)}  # some bits never vary
    for value in list(values):
        for size in range(1, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), size)))
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame(
        [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()], "node long, fingerprint long"
    )
    for bits in (0, 1, 2, 3):
        assert {tuple(r) for r in simhash.near_links(table, bits).collect()} == set(near(prints, bits))


def test_crowds_are_connected_like_all_pairs(spark):
    rng = random.Random(8)
    center = rng.getrandbits(63)
    values = {center ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))) for _ in range(250)}
    values |= {rng.getrandbits(63) for _ in range(50)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame(list(prints.items()), "node long, fingerprint long")
    for bits in (1, 2):
        links = [tuple(r) for r in simhash.near_links(table, bits, crowd=20).collect()]
        assert components(prints, links) == components(prints, near(prints, bits))
        assert all((prints[a] ^ prints[b]).bit_count() <= bits for a, b in links)


def test_thresholds_add_up_and_cost_least():
    costs = [[0.0, 5.0, 6.0, 50.0], [0.0, 1.0, 30.0, 90.0]]
    assert simhash.allocate(costs, 3) == (7.0, [1, 0])


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(5)
    order = list(range(300))
    rng.shuffle(order)
    links = list(zip(order[:120], order[1:121])) + [(order[150], x) for x in order[151:280]] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    slow = components(order, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in slow.items() if n != c}


def test_drops_near_copies_and_survives_an_empty_table(spark):
    text = prose(2, 300)
    docs = clashing(documents(spark, [(5, text), (4, text.upper()), (9, prose(3, 300)), (1, None), (2, "")]))
    kept = simhash.drop_near_copies(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 9]
    assert simhash.near_groups(docs.filter(F.lit(False)), 3, 2).count() == 0


def test_majority_needs_more_than_half():
    assert simhash.majority_bits(np.array([1, 2], np.uint64)) == 0
    assert simhash.majority_bits(np.array([3, 2, 2**63 + 2] * 200, np.uint64)) == 2
