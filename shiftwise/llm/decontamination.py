"""Benchmark passages in documents, and their removal.

Each benchmark item is cut into phrases of PHRASE_WORDS consecutive words.
Documents are gathered into shards of bounded size; a shard is indexed once
(see ``suffix_index``) and all phrases are looked up in it together.
Occurrences that overlap or touch become one span to remove.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII; the case of A to Z does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.batches import small
from shiftwise.llm.storage import save
from shiftwise.llm.suffix_index import PhraseIndex
from shiftwise.llm.text import column, whole

PHRASE_WORDS = 10
# Words that are indexed together.
SHARD_WORDS = 1_000_000
# Benchmark text that is searched for in one pass over the documents.
BLOCK_CHARACTERS = 50_000_000
CHUNK_BYTES = 1 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Letters in lower case, and a space for whatever separates words.
_LOWER = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128))
_LOWER += bytes(range(128, 256))

FOUND_SCHEMA = (
    "doc_id long, text string, n_words long, words array<struct<first: long, last: long>>, "
    "spans array<struct<start: long, end: long>>, items array<string>"
)
_PAIRS = {name: pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())])) for name, a, b in
          (("words", "first", "last"), ("spans", "start", "end"))}


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in lower case, about a megabyte at a time."""
    text, at = text.translate(_LOWER), 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK_BYTES) if at + CHUNK_BYTES < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Numbers(dict):
    """A number from 1 for every word that was asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


class Phrases(NamedTuple):
    """The distinct phrases of benchmark items, and which items have each."""

    phrases: list[tuple[bytes, ...]]
    items: list[list[str]]

    @staticmethod
    def of(items: Iterable[tuple[object, str | None]]) -> Phrases:
        """From (item_id, text); an item with fewer words than a phrase is one phrase."""
        owners: dict[tuple[bytes, ...], dict[str, None]] = {}
        for item, text in items:
            words = [word for part in words_of((text or "").encode()) for word in part]
            for first in range(max(1, len(words) - PHRASE_WORDS + 1)) if words else ():
                owned = owners.setdefault(tuple(words[first:first + PHRASE_WORDS]), {})
                if item is not None:
                    owned[str(item)] = None
        return Phrases(list(owners), [list(found) for found in owners.values()])

    def numbered(self, numbers: Numbers) -> np.ndarray:
        """A row of word numbers for each phrase, filled up with -1 at its start."""
        rows = np.full((len(self.phrases), PHRASE_WORDS), -1, np.int64)
        for row, phrase in zip(rows, self.phrases):
            row[PHRASE_WORDS - len(phrase):] = [numbers.get(word, len(numbers) + 1) for word in phrase]
        return rows


class Shard:
    """Documents whose words are indexed together."""

    def __init__(self) -> None:
        self.numbers, self.parts, self.size = Numbers(), [], 0
        self.ids, self.texts, self.starts, self.before = [], [], [], []

    def add(self, doc_id: int | None, text: str, words: list[dict], items: list[str]) -> None:
        """A document, with the words and items found in it before."""
        self.ids.append(doc_id)
        self.texts.append(text)
        self.starts.append(self.size)
        self.before.append((words, items))
        for part in words_of(text.encode()):
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part)))
            self.size += len(part)
        self.parts.append(np.zeros(1, np.int64))
        self.size += 1

    def occurrences(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of phrases and places; a document beyond a shard's size is indexed in parts that overlap."""
        symbols = np.concatenate(self.parts)
        for first in range(0, max(1, len(symbols) - PHRASE_WORDS), SHARD_WORDS):
            part = symbols[first:first + SHARD_WORDS + PHRASE_WORDS]
            found, places = PhraseIndex(part if part[-1] == 0 else np.r_[part, 0]).find(phrases)
            yield found, places + first

    def search(self, phrases: Phrases) -> Iterator[tuple]:
        """The rows of FOUND_SCHEMA."""
        rows = phrases.numbered(self.numbers)
        lengths = (rows >= 0).sum(axis=1)
        starts = np.array(self.starts)
        change = np.zeros(self.size + 1, np.int64)
        items: list[set[str]] = [set(found) for _, found in self.before]
        for document, (words, _) in enumerate(self.before):
            for span in words:
                change[starts[document] + span["first"]] += 1
                change[starts[document] + span["last"] + 1] -= 1
        for found, places in self.occurrences(rows):
            np.add.at(change, places, 1)
            np.add.at(change, places + lengths[found], -1)
            owners = np.searchsorted(starts, places, side="right") - 1
            for pair in np.unique(owners * len(rows) + found).tolist():
                items[pair // len(rows)].update(phrases.items[pair % len(rows)])
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0]))  # beginnings and ends in turn
        owners = np.searchsorted(starts, edges[::2], side="right") - 1
        first = np.searchsorted(owners, np.arange(len(starts) + 1))
        for document, end in enumerate([*self.starts[1:], self.size]):
            start = self.starts[document]
            spans = (edges.reshape(-1, 2)[first[document]:first[document + 1]] - [start, start + 1]).tolist()
            text = self.texts[document]
            yield (self.ids[document], text, end - start - 1, [dict(zip(("first", "last"), s)) for s in spans],
                   list(_in_text(text, spans)), sorted(items[document]))


def _in_text(text: str, spans: list[list[int]]) -> Iterator[dict[str, int]]:
    """Where spans of words start and end in the text, in code points."""
    words = enumerate(WORD.finditer(text))
    for first, last in spans:
        start = end = next(match for number, match in words if number == first)
        if last > first:
            end = next(match for number, match in words if number == last)
        yield {"start": start.start(), "end": end.end()}


def _batch(rows: list[tuple], with_text: bool) -> pa.RecordBatch:
    ids, texts, counts, words, spans, items = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(texts if with_text else [None] * len(ids), pa.string()),
         pa.array(counts, pa.int64()), pa.array(words, _PAIRS["words"]), pa.array(spans, _PAIRS["spans"]),
         pa.array(items, pa.list_(pa.string()))],
        ["doc_id", "text", "n_words", "words", "spans", "items"],
    )


def _search(docs: DataFrame, phrases: Phrases, with_text: bool) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in small(batches):
            for row in zip(*(batch.column(name) for name in ("doc_id", "text", "words", "items"))):
                shard.add(*(value.as_py() for value in row))
                if shard.size >= SHARD_WORDS:
                    yield _batch(list(shard.search(phrases)), with_text)
                    shard = Shard()
        if shard.ids:
            yield _batch(list(shard.search(phrases)), with_text)

    return docs.select("doc_id", "text", "words", "items").mapInArrow(each, FOUND_SCHEMA)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, spans and items.

    n_hit counts the words within benchmark phrases.  A span has the start and
    end (exclusive) in code points of what to remove.  ``items`` has the ids, as
    text and in that order, of the benchmark items with a phrase in the document;
    items that share an id count once.

    Null and empty texts have no words; items without words match nothing, and
    items without an id are searched for but not listed.  Repeated documents get a row each.  The
    benchmark may be of any size: it is searched for in blocks of about
    BLOCK_CHARACTERS, each in one pass over the documents.
    """
    asked = benchmark.select(column(item_col).alias("item"), whole(item_text_col).alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    found = docs.select(
        column(id_col).cast("long").alias("doc_id"), whole(text_col).alias("text"),
        F.expr("CAST(array() AS array<struct<first: long, last: long>>)").alias("words"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        found = _search(found, Phrases.of(rows), with_text=not last)
        found = found if last else save(found, "passages")
    hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def without_spans(text: Column, spans: Column) -> Column:
    """The text with these spans, in order and apart, taken out; null stays null."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.transform(
        F.arrays_zip(ends.alias("from"), starts.alias("to")),
        lambda part: F.substring(text, (part["from"] + 1).cast("int"), (part["to"] - part["from"]).cast("int")),
    )
    return F.when(text.isNotNull(), F.array_join(kept, ""))
