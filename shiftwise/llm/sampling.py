"""Bounded samples to fit models to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Characters of a sampled text that reach the driver, at most.
EXCERPT = 20_000
_SCALE = 1 << 40


def excerpt(text: Column, key: Column) -> Column:
    """The text, or a part of EXCERPT characters that begins where a hash of ``key`` says."""
    places = F.greatest(F.length(text) - EXCERPT, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(key), places) + 1).cast("int"), F.lit(EXCERPT))


def sample_classes(docs: DataFrame, classes: DataFrame, class_col: str, most: int) -> tuple[list[Row], dict]:
    """doc_id, class and an excerpt of the text of about ``most`` documents of each class, and the classes' sizes.

    ``classes`` has the class of each doc_id.  Documents are taken by a hash of
    their id, so the same tables give the same sample however they are stored.
    The few ids chosen are sent to the documents: no text is shuffled.  Rows
    without a class are left out, as are documents without a text.
    """
    known = classes.select("doc_id", class_col).filter(F.col(class_col).isNotNull())
    sizes = dict(known.groupBy(class_col).count().collect())
    if not sizes:
        return [], {}
    shares = [value for name, n in sizes.items() for value in (F.lit(name), F.lit(int(_SCALE * min(1, most / n))))]
    chosen = known.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_SCALE)) < F.element_at(F.create_map(*shares), F.col(class_col))
    )
    rows = excerpts(docs, chosen).collect()
    return sorted(rows, key=lambda row: (str(row[class_col]), row.doc_id, row.text)), sizes


def excerpts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The columns of ``chosen``, a bounded number of rows with a doc_id each, and an excerpt of the text."""
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    found = texts.join(F.broadcast(chosen.distinct()), "doc_id")
    return found.select(*chosen.columns, excerpt(F.col("text"), F.col("doc_id")).alias("text"))
