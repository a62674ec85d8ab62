from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwise.llm import mixing, queries
from shiftwise.llm import retrieval_packing as packing
from shiftwise.llm.queries import vocabulary_file
from shiftwise.llm.storage import save
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


SPACED = [
    "a  b", "a   b", "a \n b", "a\n b", "a\n  b", " a", "  a", "a ", "a  ", "a\n ", "a \n", "\n", " ", "a\u00a0 b",
    "a \u00a0b", "a\u3000  b", "it's 12 o'clock, isn't it?  <|endoftext|>", "a\t b", "a \t\tb", "x\x1c y", "\u2028 z",
    "a<|endoftext|>b", "a <|endoftext|> b", "a  <|endoftext|>  b", "a \n <|endoftext|>\n b", "<|endoftext|><|endoftext|>",
]


def test_word_by_word_ids_equal_those_of_the_whole_text(encode):
    with open(vocabulary_file(), "rb") as file:
        tokenizer = packing.Tokenizer(file.read(), packing.added_tokens(vocabulary_file()))
    texts = SPACED + [t or "" for t in ODD_TEXTS if len(t or "") < 1000] + [" ".join(SPACED)]
    together = tokenizer.of(pa.array(texts))
    for text, ids in zip(texts, together, strict=True):
        assert ids.tolist() == tokenizer.of(pa.array([text]))[0].tolist() == encode(text), repr(text)


def test_batches_of_texts_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 10)
    texts = pa.array(["", "123456789", "12", None, "", "x" * 25, "é" * 5, None])
    slices = list(packing.by_size(texts))
    assert [i for s in slices for i in range(s.start, s.stop)] == list(range(len(texts)))
    assert all(s.stop - s.start == 1 or sum(len((t.as_py() or "").encode()) for t in texts[s]) <= 10 for s in slices)


def test_every_token_is_in_exactly_one_piece(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 40_000)
    texts = ODD_TEXTS + SPACED + [prose(i % 9, 30 * i) for i in range(40)]
    rows = list(enumerate(texts))
    pieces = packing.packed(clashing(documents(spark, rows)), vocabulary_file()).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id])
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
    assert dict(ids) == {i: encode(text) + [packing.END_OF_TEXT] for i, text in rows}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    full = sum(sum(n for _, n in parts) == packing.SEQUENCE_TOKENS for parts in sequences.values())
    assert len(sequences) - full <= 1 + sum(map(len, ids.values())) // 40_000


def test_related_documents_share_a_sequence():
    rng = np.random.default_rng(0)
    subjects = [rng.integers(1000 * s, 1000 * s + 60, 200).astype(np.uint16) for s in (1, 2, 3, 4) for _ in range(5)]
    order = rng.permutation(20)
    index = packing.Index([subjects[i] for i in order], np.ones(1 << 16, np.float32), 200)
    together = defaultdict(set)
    for document, _, _, sequence, _ in packing.pack(index, 1000):
        together[sequence].add(order[document] // 5)
    assert [len(subject) for subject in together.values()] == [1, 1, 1, 1]


def test_bm25_scores_rank_by_shared_rare_tokens():
    ids = [np.array(t, np.uint16) for t in ([5, 6, 7], [7, 7, 8, 9], [6, 7, 9], [1, 2])]
    rarity = np.ones(1 << 16, np.float32)
    index = packing.Index(ids, rarity, 3)

    def score(seed, other):
        total = 0
        for token in set(seed) & set(other):
            times = other.count(token)
            norm = packing.K1 * (1 - packing.B + packing.B * len(other) / 3)
            total += times * (packing.K1 + 1) / (times + norm)
        return total

    lists = [i.tolist() for i in ids]
    scores = index.scores(0)
    assert scores.tolist() == pytest.approx([score(lists[0], other) for other in lists])


def test_common_tokens_of_a_long_seed_count():
    # 100 rare tokens that only the seed has, and 20 less rare ones that it shares.
    shared = np.arange(1000, 1020, dtype=np.uint16)
    seed = np.r_[np.arange(2000, 2100, dtype=np.uint16), shared]
    others = [np.arange(i, i + 20, dtype=np.uint16) for i in range(3000, 3200, 20)]
    rarity = np.ones(1 << 16, np.float32)
    rarity[2000:2100] = 9
    index = packing.Index([seed, *others, shared], rarity, 20)
    assert np.flatnonzero(index.scores(0)).tolist() == [0, 11]


def test_shards_hold_like_documents(spark, monkeypatch):
    """More of a document's ten best neighbours are in its shard than a share by chance."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2_000_000)  # six shards
    docs = queries.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    file = vocabulary_file()
    with open(file, "rb") as ranks:
        tokens = save(packing.tokenized(docs, ranks.read(), packing.added_tokens(file)), "tokens")
    n, total = tokens.count(), tokens.agg(F.sum("n_tokens")).first()[0]
    frequencies = packing.document_frequencies(tokens)
    rarity = np.maximum(0, np.log((n - frequencies + 0.5) / (frequencies + 0.5))).astype(np.float32)
    topics = packing.find_topics(tokens, rarity, frequencies, n)
    rows = packing._sharded(tokens, topics).collect()
    shards = np.array([row.shard for row in rows])
    index = packing.Index([np.frombuffer(row.ids, np.uint16) for row in rows], rarity, total / n)
    found = []
    for seed in range(0, n, 50):
        scores = index.scores(seed)
        scores[seed] = -1
        found.append((shards[np.argsort(-scores)[:10]] == shards[seed]).mean())
    chance = (np.bincount(shards) / n) ** 2
    assert np.mean(found) > 0.45 > 2 * chance.sum()


def test_empty_table(spark):
    assert packing.packed(documents(spark, []), vocabulary_file()).count() == 0


def test_sequences_follow_the_mixed_order_of_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 40_000)
    # Texts longer than a sequence: every document begins at least one.
    rows = [(i, prose(i, 700), "small" if i % 5 == 0 else "large") for i in range(100)]
    docs = documents(spark, rows)
    weights = mixing.listed_weights({"small": 1, "large": 2})
    mixed = mixing.numbered(docs, "source", weights, "place", block_rows=1)
    mixed = save(mixed, "mixed")
    pieces = packing.packed(mixed, vocabulary_file(), order_col="place").collect()
    first = {p.sequence_id: p.doc_id for p in pieces if p.offset == 0}
    assert len(first) == sum(p.offset == 0 for p in pieces) >= 100
    begins = list(dict.fromkeys(first[s] for s in sorted(first)))
    place = {r.doc_id: r.place for r in mixed.collect()}
    assert begins == sorted(begins, key=place.get)
    # 20 small and 40 large ones take turns before the small source ends.
    sources = ["small" if i % 5 == 0 else "large" for i in begins if place[i] < 60]
    for end in range(15, min(len(sources), 55)):
        assert abs(sources[:end].count("small") - end / 3) <= 2
