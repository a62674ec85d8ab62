"""Exact duplicates, found with counting quotient filters.

Texts are equal when they are identical after each run of white space is
replaced by one space.  Every partition counts the 64-bit fingerprints of its
texts in quotient filters; the filters are merged block by block; and only
texts whose fingerprint occurs more than once are compared byte by byte.

A filter stores fingerprints without loss.  The leading bits of a fingerprint
name its block, the next ones (the quotient) its slot, and only the rest (the
remainder) is stored, in order within the slot.  So two filters merge by
sorting their remainders, and no fingerprint is confused with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.storage import save
from shiftwise.llm.text import SPACE, column, whole

# Fingerprints in one block of the merged filter: what one task holds at once.
BLOCK_ROWS = 1 << 18

FILTER_SCHEMA = "block long, quotient_bits int, runs binary, remainders binary, repeated binary, extra binary"


def pack_filter(prints: np.ndarray, counts: np.ndarray, block_bits: int) -> dict:
    """A quotient filter of sorted distinct fingerprints of one block."""
    n = len(prints)
    quotient_bits = max(1, int(n - 1).bit_length())
    rest = prints << np.uint64(block_bits)
    slots = (rest >> np.uint64(64 - quotient_bits)).astype(np.int64)
    kept_bytes = _remainder_bytes(block_bits, quotient_bits)
    remainders = (rest << np.uint64(quotient_bits)).astype(">u8").view(np.uint8).reshape(n, 8)
    repeated = np.flatnonzero(counts > 1)
    return {
        "quotient_bits": quotient_bits,
        "runs": np.bincount(slots, minlength=1 << quotient_bits).astype("<u4").tobytes(),
        "remainders": remainders[:, :kept_bytes].tobytes(),
        "repeated": repeated.astype("<u4").tobytes(),
        "extra": (counts[repeated] - 1).astype("<i8").tobytes(),
    }


def unpack_filter(block: int, block_bits: int, quotient_bits: int, runs: bytes, remainders: bytes,
                  repeated: bytes, extra: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that ``pack_filter`` stored."""
    run_lengths = np.frombuffer(runs, "<u4")
    slots = np.repeat(np.arange(len(run_lengths), dtype=np.uint64), run_lengths)
    kept_bytes = _remainder_bytes(block_bits, quotient_bits)
    padded = np.zeros((len(slots), 8), np.uint8)
    padded[:, :kept_bytes] = np.frombuffer(remainders, np.uint8).reshape(len(slots), kept_bytes)
    remainder = padded.view(">u8").ravel().astype(np.uint64)
    rest = (slots << np.uint64(64 - quotient_bits)) | (remainder >> np.uint64(quotient_bits))
    prints = rest >> np.uint64(block_bits)
    if block_bits:
        prints |= np.uint64(block) << np.uint64(64 - block_bits)
    counts = np.ones(len(slots), np.int64)
    counts[np.frombuffer(repeated, "<u4")] += np.frombuffer(extra, "<i8")
    return prints, counts


def _remainder_bytes(block_bits: int, quotient_bits: int) -> int:
    return -(-(64 - block_bits - quotient_bits) // 8)


def merge_counts(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their summed counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
    return prints[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(keyed: DataFrame) -> DataFrame:
    """The values of ``fingerprint`` that occur in more than one row."""
    rows = keyed.count()
    block_bits = max(0, (rows // BLOCK_ROWS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            if len(new):
                prints, counts = merge_counts(np.r_[prints, new], np.r_[counts, np.ones(len(new), np.int64)])
        if not len(prints):
            return
        blocks = (prints >> np.uint64(64 - block_bits)) if block_bits else np.zeros(len(prints), np.uint64)
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
        filters = [
            {"block": int(blocks[a]), **pack_filter(prints[a:b], counts[a:b], block_bits)}
            for a, b in zip(starts, np.r_[starts[1:], len(prints)])
        ]
        for first in range(0, len(filters), 1000):
            frame = pd.DataFrame(filters[first:first + 1000]).astype({"quotient_bits": "int32"})
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [
            unpack_filter(f.block, block_bits, f.quotient_bits, f.runs, f.remainders, f.repeated, f.extra)
            for f in filters.itertuples()
        ]
        prints, counts = merge_counts(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
        return pd.DataFrame({"fingerprint": prints[counts > 1].view(np.int64)})

    filters = keyed.select("fingerprint").mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("block").applyInPandas(merge, "fingerprint long")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.regexp_replace(whole(text_col), SPACE, " ")
    return docs.select(column(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "fingerprint", F.xxhash64("text")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays.  Null counts as the
    empty text, and empty texts are equal.  Rows that repeat an id stay or go
    together; rows without an id can't be told apart and always stay.
    """
    keyed = _keyed(docs, id_col, text_col)
    prints = save(
        keyed.select("doc_id", "fingerprint", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")),
        "text-fingerprints",
    )
    suspects = save(repeated_fingerprints(prints), "repeated-fingerprints")
    # Grouping by the text itself compares the bytes; copies are combined
    # before the shuffle, so a text with very many copies costs no more.
    groups = (
        keyed.join(suspects, "fingerprint")
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Read back from storage, so that a join key with very many rows is split.
    groups = save(groups, "text-groups")
    single = F.col("group_size").isNull()
    return (
        prints.join(groups, "text_sha256", "left")
        .withColumn("keep_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("doc_id").isNull()).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = exact_groups(docs, id_col, text_col).filter(~F.col("kept")).select("doc_id")
    return without_ids(docs, dropped, id_col)


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped`` (column doc_id)."""
    name = "_" + max(docs.columns, key=len)  # longer than any column it could clash with
    dropped = save(dropped.select(F.col("doc_id").alias(name)), "dropped-ids")
    return docs.join(dropped, column(id_col).cast("long") == column(name), "left_anti")
