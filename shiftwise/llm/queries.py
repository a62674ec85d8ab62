"""The operators applied to a table folder: documents, labels, pages, conversations.

Every function takes (spark, folder) and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import (
    decontamination,
    exact_dedup,
    host_rules,
    language_id,
    mixing,
    quality_model,
    retrieval_packing,
    secret_scan,
    simhash,
    url_filter,
)

NEAR_COPY_WORDS = 3
NEAR_COPY_BITS = 2
# Sources take turns in proportion to the square root of their size.
MIX_EXPONENT = 0.5

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def vocabulary_file() -> str:
    """The byte-level vocabulary that sequences are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_share(parts: int) -> Column:
    """The part, 0 to parts - 1, that a document's id falls into."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return simhash.near_groups(read(spark, folder, "documents"), NEAR_COPY_WORDS, NEAR_COPY_BITS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document; its source is its host."""
    return host_rules.quality_report(read(spark, folder, "documents"), "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The turn at which every document comes in the mixed corpus."""
    return mixing.mix_report(read(spark, folder, "documents"), "source", mixing.share_weights(MIX_EXPONENT))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pairs = F.create_map(*[F.lit(value) for pair in URL_RULES.items() for value in pair])
    rules = spark.range(1).select(F.explode(pairs).alias("rule", "verdict"))
    return url_filter.judge_urls(read(spark, folder, "pages"), rules)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = retrieval_packing.packed(read(spark, folder, "documents"), vocabulary_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts and places of those in plain sight, and all places."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["decoded"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("plain", plain).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(places(F.col("plain")), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        "unopened",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = id_share(3) == 1
    known = labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(docs, quality_model.fit_model(docs, known))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out."""
    docs = read(spark, folder, "documents")
    held_out = id_share(4) == 2
    network = language_id.fit_network(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return language_id.predict_languages(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is in the benchmark, and in which of its items."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
