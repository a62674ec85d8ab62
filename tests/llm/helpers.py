"""Small document tables for the tests; all their texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like those that the operators work with.
CLASHING = ("kept", "fingerprint", "row", "host", "base_failed", "source.name", "TURN", "ids")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENT)


def clashing(docs: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHING)])


def prose(seed: int, words: int) -> str:
    """Words without any repeated passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


ODD_TEXTS = [
    None, "", " \t\n\x0b ", "word", "two words", "a b  c", "\U0001f600 café İ", "x" * 300_000,
    prose(1, 40_000), "same same same same", "  lead and trail  ", "line\n \nline\n\nline", "\n\n \n",
]
