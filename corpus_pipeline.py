"""From raw documents to training sequences.

Low-quality documents go, then exact and near copies; the sources that are left
are mixed to their target weights and packed into sequences of related texts.
Every stage takes (spark, docs, folder); its result is written as Parquet and
read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.llm import exact_dedup, host_rules, mixing, queries, retrieval_packing, simhash
from shiftwise.llm.storage import save

MIXED_PLACE = "mixed_place"


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules, as does their source."""
    return host_rules.keep_good(docs, "source")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, queries.NEAR_COPY_WORDS, queries.NEAR_COPY_BITS)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number the documents in the order in which the sources take turns."""
    return mixing.numbered(docs, "source", mixing.share_weights(queries.MIX_EXPONENT), MIXED_PLACE)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, numbered in the mixed order."""
    return retrieval_packing.packed(docs, queries.vocabulary_file(), order_col=MIXED_PLACE)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mixing", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
