"""Packing documents into training sequences, related documents together.

Documents are tokenized and dealt into shards by topic and rarest token, so that
texts on the same subject tend to meet.  Each shard has an inverted index with
BM25 weights, whose document frequencies cover the whole corpus.  A sequence
begins with a seed document; the index returns the documents most like it that
are not used yet, and they fill the sequence in that order.  A document that is
longer than the room left is cut, and its rest begins the next sequence, so
only the last sequence of a shard has padding.

Documents can come in an order that is to last, such as that of mixed sources.
Sequences are then numbered by the places of the documents that begin them.
"""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shiftwise.llm.batches import small
from shiftwise.llm.storage import save
from shiftwise.llm.text import column

SEQUENCE_TOKENS = 2048
# A text of 2 GB, the longest there is, has fewer than 2 ** 20 sequences.
START_BITS = 20
END_OF_TEXT = 1
# Tokens that one task indexes and packs.
SHARD_TOKENS = 4_000_000
# Text that is tokenized at once.
BATCH_BYTES = 8_000_000
# Topics that documents are sorted by, and the sample they are fitted to.
TOPICS = 16
FIT_DOCUMENTS, FIT_TOKENS = 2_000, 5_000
K1, B = 1.2, 0.75

# How the byte-level vocabularies split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Tokenizer:
    """Token ids of whole batches of texts; every distinct word of a batch is encoded once."""

    def __init__(self, ranks: bytes, added: dict[str, int]):
        pairs = (line.split() for line in ranks.splitlines())
        vocabulary = {b64decode(token): int(rank) for token, rank in pairs}
        if max(*vocabulary.values(), *added.values()) >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self.encoding = tiktoken.Encoding(
            "words", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens=added
        )
        self.begins = np.zeros(1 << 16, bool)
        self.begins[[rank for token, rank in vocabulary.items() if token[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint16)

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text.

        A space after a word always begins a new token, so words can be encoded
        apart from each other, each with the space before it.  White space before
        a space can join it in one token: such texts are encoded whole.
        """
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, which = coded.dictionary, coded.indices.to_numpy()
        firsts = np.r_[0, np.cumsum(split.value_lengths().to_numpy())[:-1]]
        ending = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        joins = np.array([end.isspace() for end in ending.dictionary.to_pylist()], bool)[ending.indices.to_numpy()]
        empty = pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        apart = np.flatnonzero(~joins & ~empty)
        ids = self.encode(pc.binary_join(pa.ListArray.from_arrays([0, len(apart) + 1], pa.concat_arrays(
            [pa.array([""]), words.take(pa.array(apart))])), " ")[0].as_py())
        start, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[apart] = np.flatnonzero(self.begins[ids])
        length[apart] = np.diff(np.r_[start[apart], len(ids)])
        # The first word of a text has no space before it.
        bad = joins[which] | empty[which]
        bad[firsts] = joins[which[firsts]]
        bad = np.logical_or.reduceat(bad, firsts)
        counts = length[which]
        counts[firsts] = 0
        ends = np.cumsum(counts)
        found = ids[np.repeat(start[which] - ends + counts, counts) + np.arange(ends[-1])]
        begin = ends[firsts].tolist()
        return [
            self.encode(texts[i].as_py()) if bad[i] else np.concatenate([self.encode(words[first].as_py()), found[a:b]])
            for i, (first, a, b) in enumerate(zip(which[firsts].tolist(), begin, [*begin[1:], len(found)]))
        ]


def by_size(texts: pa.Array) -> Iterator[slice]:
    """Slices of texts of about BATCH_BYTES together, or of single longer ones."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BATCH_BYTES, "right")))
        yield slice(first, last)
        first = last


def added_tokens(ranks_file: str) -> dict[str, int]:
    """The tokens that a text can name, such as <|endoftext|>, from the .json file beside the ranks."""
    with Path(ranks_file).with_suffix(".json").open(encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def tokenized(docs: DataFrame, ranks: bytes, added: dict[str, int], id_col: str = "doc_id",
              text_col: str = "text", order_col: str | None = None) -> DataFrame:
    """doc_id, place (null without ``order_col``), n_tokens, rarest (its highest token id) and ids of every document.

    ids ends with END_OF_TEXT; null and empty texts consist of it alone.
    Vocabularies number their tokens by frequency, so the highest id is the rarest.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks, added)
        for batch in batches:
            for rows in by_size(batch.column(2)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids = [np.append(found, np.uint16(END_OF_TEXT)) for found in tokenizer.of(pc.fill_null(part.column(2), ""))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([int(i.max()) for i in ids], pa.int32()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "place", "n_tokens", "rarest", "ids"],
                )

    place = F.lit(None) if order_col is None else column(order_col)
    return docs.select(
        column(id_col).cast("long").alias("doc_id"), place.cast("long").alias("place"), column(text_col).alias("text")
    ).mapInArrow(each, "doc_id long, place long, n_tokens long, rarest int, ids binary")


def postings(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (token, document) pairs in that order, and how often each occurs."""
    # Both numbers of a pair share one key; short keys sort twice as fast.
    bits, key = (16, np.uint32) if len(ids) <= 1 << 16 else (32, np.uint64)
    owner = np.repeat(np.arange(len(ids), dtype=key), [len(i) for i in ids])
    keys = np.concatenate(ids).astype(key)
    keys <<= key(bits)
    keys |= owner
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    times = np.diff(np.r_[starts, len(keys)])
    keys = keys[starts]
    return keys >> key(bits), keys & key((1 << bits) - 1), times


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, np.int64)
        for batch in small(batches):
            token, _, _ = postings([np.frombuffer(i.as_py(), np.uint16) for i in batch.column(0)])
            found += np.bincount(token, minlength=1 << 16)
        token = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(found[token])], ["token", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n"))
    frequencies = np.zeros(1 << 16, np.int64)
    for token, n in counts.collect():  # at most one row for each token of the vocabulary
        frequencies[token] = n
    return frequencies


class Topics(NamedTuple):
    """Centres of documents with like common tokens, such as those of one language."""

    column: np.ndarray  # of each token, -1 for rare ones
    rarity: np.ndarray
    centres: np.ndarray

    def points(self, ids: list[np.ndarray]) -> np.ndarray:
        """Each document's direction: how much each common token counts in it."""
        token, document, times = postings(ids)
        common = self.column[token] >= 0
        token, document, times = token[common], document[common], times[common]
        points = np.zeros((len(ids), self.column.max() + 1), np.float32)
        points[document, self.column[token]] = self.rarity[token] * times / (times + K1)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)

    def of(self, ids: list[np.ndarray]) -> np.ndarray:
        return (self.points(ids) @ self.centres.T).argmax(axis=1)

    @staticmethod
    def fit(ids: list[np.ndarray], rarity: np.ndarray, common: np.ndarray) -> Topics:
        """TOPICS centres by k-means, numbered so that like ones follow each other."""
        column = np.full(1 << 16, -1)
        column[common] = np.arange(len(common))
        topics = Topics(column, rarity, np.zeros((1, len(common)), np.float32))
        if len(ids) < 2 or not len(common):
            return topics
        points = topics.points(ids)
        centres = points[:TOPICS].copy()
        for _ in range(15):
            nearest = (points @ centres.T).argmax(axis=1)
            for i in np.unique(nearest):
                centres[i] = points[nearest == i].mean(axis=0)
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        line = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[0][:, 0]
        return topics._replace(centres=centres[np.argsort(line)])


def find_topics(tokens: DataFrame, rarity: np.ndarray, frequencies: np.ndarray, n: int) -> Topics:
    """Topics fitted to about FIT_DOCUMENTS documents, up to FIT_TOKENS tokens of each."""
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1, FIT_DOCUMENTS / max(1, n)))
    sample = tokens.filter(chosen).select(F.substring("ids", 1, 2 * FIT_TOKENS)).collect()
    ids = [np.frombuffer(part, np.uint16) for part in sorted(row[0] for row in sample)]
    # Tokens that one document in fifty has, and not most.
    common = np.flatnonzero((frequencies > n / 50) & (rarity > 0))
    return Topics.fit(ids, rarity, common)


class Index:
    """An inverted index of one shard with BM25 weights."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, average_tokens: float):
        self.ids = ids
        token, self.documents, times = postings(ids)
        lengths = np.array([len(i) for i in ids], np.float32)
        norm = K1 * (1 - B + B * lengths / average_tokens)
        times = times.astype(np.float32)
        self.weights = rarity[token] * times * np.float32(K1 + 1) / (times + norm[self.documents])
        first = np.searchsorted(token, np.arange((1 << 16) + 1))
        # The distinct tokens of each document that weigh anything; short keys sort many times as fast.
        useful = np.flatnonzero(rarity[token] > 0)
        owners = self.documents[useful].astype(np.uint16 if len(ids) <= 1 << 16 else np.uint32)
        self.terms = token[useful[np.argsort(owners, kind="stable")]]
        self.terms_from = np.r_[0, np.cumsum(np.bincount(owners, minlength=len(ids)))].tolist()
        # Weights of common tokens are also kept as whole rows, which add up many times as fast.
        common = np.flatnonzero((np.diff(first) > len(ids) // 8) & (rarity > 0))
        self.rows = np.zeros((len(common), len(ids)), np.float32)
        self.row_of = np.full(1 << 16, -1)
        self.row_of[common] = np.arange(len(common))
        self.first = first.tolist()
        for term, row in zip(common.tolist(), self.rows):
            found = slice(self.first[term], self.first[term + 1])
            row[self.documents[found]] = self.weights[found]

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document for all tokens of the seed."""
        terms = self.terms[self.terms_from[seed]:self.terms_from[seed + 1]]
        rows = self.row_of[terms]
        scores = self.rows[rows[rows >= 0]].sum(axis=0)
        found = [slice(self.first[term], self.first[term + 1]) for term in terms[rows < 0].tolist()]
        if found:
            documents = np.concatenate([self.documents[f] for f in found])
            weights = np.concatenate([self.weights[f] for f in found])
            scores += np.bincount(documents, weights, len(scores))
        return scores


def pack(index: Index, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The pieces (document, start, length, sequence, offset) of one shard, sequence by sequence.

    Each sequence takes the unused documents that are most like the one that
    began it, and when none has anything in common with it, the next unused one.
    """
    free = np.ones(len(index.ids), bool)
    following = sequence = offset = 0
    scores: np.ndarray | None = None  # for the document that began the sequence
    while True:
        document = int(scores.argmax()) if scores is not None else 0
        if scores is None or scores[document] <= 0:
            while following < len(free) and not free[following]:
                following += 1
            if following == len(free):
                return
            document = following
        free[document], start = False, 0
        if scores is not None:
            scores[document] = 0
        while rest := len(index.ids[document]) - start:
            length = min(rest, size - offset)
            yield document, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == size:
                sequence, offset, scores = sequence + 1, 0, None
        if offset and scores is None:
            scores = index.scores(document) * free


def packed(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           order_col: str | None = None) -> DataFrame:
    """All documents cut into pieces of training sequences.

    One row per piece: doc_id, start (tokens of its document before it),
    length, doc_tokens, sequence_id, offset (in the sequence), and ids, the token
    ids as unsigned 32-bit little-endian numbers.  Every token of every document
    is in exactly one piece.  Rows that repeat an id are packed apart.

    ``order_col`` has a whole number of 0 or more for each document, no two
    alike.  In the order of sequence_id, the documents that begin the sequences
    are then in the order of this column.
    """
    ranks, added = Path(ranks_file).read_bytes(), added_tokens(ranks_file)
    tokens = save(tokenized(docs, ranks, added, id_col, text_col, order_col), "tokens")
    n, total = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    frequencies = document_frequencies(tokens)
    # Tokens that over half of the documents hold say nothing about a subject.
    rarity = np.maximum(0, np.log((n - frequencies + 0.5) / (frequencies + 0.5))).astype(np.float32)

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("doc_id", "ascending")])
        names = table["doc_id"].combine_chunks()
        index = Index([np.frombuffer(i.as_py(), np.uint16) for i in table["ids"]], rarity, total / n)
        pieces = list(pack(index, SEQUENCE_TOKENS))
        document, start, length, sequence, offset = np.array(pieces, np.int64).T
        if order_col is None:
            numbers = sequence + (key[0].as_py() << 32)
        else:
            # A document begins at most one sequence in each SEQUENCE_TOKENS of its tokens.
            begins = offset == 0
            places = table["place"].to_numpy()[document[begins]]
            numbers = ((places << START_BITS) + start[begins] // SEQUENCE_TOKENS)[sequence]
        ids = [index.ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces]
        return pa.table({
            "doc_id": names.take(pa.array(document)),
            "start": start,
            "length": length,
            "doc_tokens": np.array([len(i) for i in index.ids], np.int64)[document],
            "sequence_id": numbers,
            "offset": offset,
            "ids": pa.array(ids, pa.binary()),
        })

    # Twice as many partitions as shards: few get more than two.
    topics = find_topics(tokens, rarity, frequencies, n)
    shards = _sharded(tokens, topics).repartition(2 * (total // SHARD_TOKENS + 1), "shard")
    return shards.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def _by_subject(tokens: DataFrame, topics: Topics, *kept: str) -> DataFrame:
    """The columns ``kept`` and ``subject``: documents with like common and rare tokens have like ones."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            topic = topics.of([np.frombuffer(i.as_py(), np.uint16) for i in batch["ids"]])
            subject = topic << 12 | batch["rarest"].to_numpy() >> 4
            yield batch.select(kept).append_column("subject", pa.array(subject, pa.int32()))

    schema = tokens.select(*kept).schema.add("subject", IntegerType())
    return tokens.select(*dict.fromkeys([*kept, "rarest", "ids"])).mapInArrow(each, schema)


def _sharded(tokens: DataFrame, topics: Topics) -> DataFrame:
    """doc_id, place, ids and shard: about SHARD_TOKENS tokens of documents on like subjects.

    All tokens are laid out in the order of their document's subject, and at
    random within one, and cut into shards.  So a subject that very many
    documents have is spread over several shards.
    """
    sizes = _by_subject(tokens, topics, "n_tokens").groupBy("subject").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("subject")) - F.col("size")
    layout = F.broadcast(sizes.withColumn("before", before))  # at most TOPICS * 4096 rows
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    place = F.col("before") + F.col("size") * chance
    return _by_subject(tokens, topics, "doc_id", "place", "ids").join(layout, "subject").select(
        "doc_id", "place", "ids", F.floor(place / SHARD_TOKENS).alias("shard")
    )
