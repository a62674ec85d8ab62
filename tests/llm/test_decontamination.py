"""Benchmark passages found in documents, against a plain search word by word."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwise.llm import decontamination, queries
from shiftwise.llm.suffix_index import PhraseIndex
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_search(docs, items):
    """n_words, n_hit and items of each (doc_id, text), by comparing words at every place."""
    phrases = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    lengths = {len(p) for p in phrases}
    found = {}
    for doc, text in docs:
        words, hit, owners = WORD.findall(lowered(text)), set(), set()
        for i in range(len(words)):
            for n in lengths:
                if i + n <= len(words) and (items_of := phrases.get(tuple(words[i:i + n]))):
                    hit.update(range(i, i + n))
                    owners |= items_of
        found[doc] = (len(words), len(hit), sorted(owners))
    return found


def search(spark, docs, items):
    asked = spark.createDataFrame(items, "item_id long, text string")
    return decontamination.find_passages(docs, asked)


def test_phrases_are_found_wherever_they_occur():
    random = np.random.default_rng(0)
    for _ in range(40):
        texts = [random.integers(1, random.integers(2, 6), random.integers(0, 30)).tolist() for _ in range(6)]
        symbols = np.array([symbol for text in [*texts, *texts[:2]] for symbol in [*text, 0]])
        phrases = np.array([[-1] * (4 - n) + random.integers(1, 8, n).tolist() for n in random.integers(1, 5, 20)])
        number, place = PhraseIndex(symbols).find(phrases)
        wanted = [
            (i, j) for i, row in enumerate(phrases) for j in range(len(symbols))
            if row[row >= 0].tolist() == symbols[j:j + (row >= 0).sum()].tolist()
        ]
        assert sorted(zip(number.tolist(), place.tolist())) == wanted


@pytest.mark.parametrize("shard_words", [40, 1_000_000])
def test_equals_plain_search(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    items = [(i, prose(i, rng.randint(1, 40)).title()) for i in range(12)]
    items += [(3, "two WORDS"), (20, None), (21, " .,! "), (22, items[0][1] + "!"), (23, "café-İ Ünder"), (None, "x y")]
    texts = [t if t is None or len(t) < 100_000 else t[:4000] for t in ODD_TEXTS]
    for _ in range(40):
        parts = [prose(rng.randint(100, 10_000), rng.randint(0, 30))]
        for _, text in rng.choices(items[:12], k=rng.randint(0, 3)):
            words = text.split()
            start = rng.randint(0, len(words) - 1)
            parts += [" ;\n".join(words[start:start + rng.randint(1, 30)]), prose(rng.randint(100, 10_000), rng.randint(0, 3))]
        texts.append(" ".join(parts))
    texts += ["CAFé-İ ünder", "café İ Ünder x, Y"]
    docs = [(i, text) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in search(spark, clashing(documents(spark, docs)).coalesce(2), items).collect()}
    listed = [(i, t) for i, t in items if i is not None]
    wanted = plain_search(docs, listed)
    assert {d: (r.n_words, r["items"]) for d, r in found.items()} == {d: (w[0], w[2]) for d, w in wanted.items()}
    hits = {d: w[1] for d, w in plain_search(docs, items).items()}
    assert {d: r.n_hit for d, r in found.items()} == hits and sum(hits.values()) > 200
    for doc, text in docs:
        taken = sum(len(WORD.findall(lowered(text[s.start:s.end]))) for s in found[doc].spans)
        assert taken == hits[doc]


def test_spans_are_removed(spark):
    passage = prose(7, 12)
    docs = documents(spark, [(1, f"é before, {passage}. After"), (2, "clean"), (3, None), (1, passage)])
    found = search(spark, docs, [(5, passage)])
    cut = docs.join(found, "doc_id").select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans")).alias("left"))
    left = cut.filter("doc_id <> 1").collect()
    assert {r.doc_id: r.left for r in left} == {2: "clean", 3: None}
    one = documents(spark, [(1, f"é before, {passage}. After")]).join(found.filter("n_words > 12"), "doc_id")
    assert one.select(decontamination.without_spans(F.col("text"), F.col("spans"))).first()[0] == "é before, . After"


def test_benchmark_in_blocks_and_empty_tables(spark, monkeypatch):
    items = [(i, prose(i, 15)) for i in range(9)]
    docs = documents(spark, [(i, prose(i, 15) + " " + prose(i + 1, 12)) for i in range(12)])
    at_once = {tuple(map(str, r)) for r in search(spark, docs, items).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 300)
    assert {tuple(map(str, r)) for r in search(spark, docs, items).collect()} == at_once
    assert search(spark, docs.limit(0), items).count() == 0
    assert [r.n_hit for r in search(spark, docs, []).collect()] == [0] * 12


def test_documents_table(spark, sf001):
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in queries.benchmark_leaks(spark, sf001).collect()}
    docs = queries.read(spark, sf001, "documents").select("doc_id", "text").collect()
    items = queries.read(spark, sf001, "benchmark").select("item_id", "text").collect()
    wanted = plain_search(docs, items)
    assert found == {d: (w[0], w[1], len(w[2])) for d, w in wanted.items()}
