from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from shiftwise.llm import exact_dedup
from tests.llm.helpers import CLASHING, ODD_TEXTS, clashing, documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_ROWS", 16)  # several filter blocks
    texts = ODD_TEXTS + ["a b", "a  b", "a\tb", "ab", "a b "] * 3 + [f"text {i % 70}" for i in range(150)]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    found = exact_dedup.exact_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_keeps_one_of_each_text_with_all_columns(spark):
    docs = clashing(documents(spark, [(3, "a b"), (1, "a  b"), (2, "c"), (4, None), (5, "")]))
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and CLASHING[0] in kept.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_empty_table_and_missing_ids(spark):
    assert exact_dedup.exact_groups(documents(spark, [])).count() == 0
    rows = exact_dedup.exact_groups(documents(spark, [(None, "a"), (7, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.group_size, r.kept) for r in rows if r.keep_id) == [
        (False, 7, 2, True), (True, 7, 2, True)
    ]
    assert [r.kept for r in rows if r.keep_id is None] == [True, True]
    missing = documents(spark, [(None, "a"), (7, "a"), (8, "a"), (None, "a")])
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_exact_copies(missing).collect()) == ["7", "None", "None"]


@pytest.mark.parametrize("block_bits", [0, 5])
@pytest.mark.parametrize("n", [1, 2, 1000])
def test_filters_hold_fingerprints_without_loss(n, block_bits):
    rng = np.random.default_rng(n)
    block = 19 if block_bits else 0
    prints = rng.integers(0, 1 << 64, n, dtype=np.uint64) >> np.uint64(block_bits)
    prints = np.unique(prints | np.uint64(block << (64 - block_bits) if block_bits else 0))
    counts = rng.integers(1, 4, len(prints))
    packed = exact_dedup.pack_filter(prints, counts, block_bits)
    back, times = exact_dedup.unpack_filter(block, block_bits, **packed)
    assert (back == prints).all() and (times == counts).all()
