"""Quality rules for documents and for the hosts they come from.

Each text gets counts of words, symbols, repeated lines and repeated word
windows, and fails when it is too short or mostly repetition.  Hosts are
judged by how many of their texts fail: a host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts, so a
host with few texts is not condemned by them.  The texts of a rejected host go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.storage import save
from shiftwise.llm.text import SPACE, column, whole, words

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
WINDOW = 3
# A host is rejected when its shrunk failure rate exceeds this.
MAX_HOST_FAILURE = 0.9

SYMBOLS = "#*$%&|<>"


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words of array column ``_words`` that lie in a
    window of three words that occurs twice or more, first occurrence included."""
    count = F.size("_words")
    hashes = F.when(
        count >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), count - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_hashes", hashes)
    # Most texts repeat no window; only the others pay for the sort below.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(repeats, placed))
    same = lambda x, j: F.coalesce(F.get("_placed", j)["h"] == x["h"], F.lit(False))
    found = F.filter("_placed", lambda x, j: same(x, j - 1) | same(x, j + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(found, lambda x: x["i"])))
    # A window covers its words up to the start of the next one.
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - s, F.lit(WINDOW))),
        ),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_hashes", "_placed", "_starts"
    )


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED_SHARE * n_words)


def text_counts(texts: DataFrame) -> DataFrame:
    """The counts and base_failed of (doc_id, host, text); null texts have no words."""
    text = whole("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")
    counted = with_repeated_words(texts.withColumn("_words", words(text)).withColumn("_lines", lines))
    return counted.select(
        "doc_id",
        "host",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    ).withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Per ``host``: its texts, failures, shrunk failure rate and verdict.

    The beta prior has the mean and variance of the hosts' failure rates, less
    the variance that chance alone gives them.  If chance explains all of it,
    every host gets the common rate.  Texts without a host form one host.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("inverse_size"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - noise * F.col("inverse_size"), noise * 1e-6)
    # One row: its weight says how many texts the prior counts for.
    mean, weight = prior.select(
        "mean", F.when(between > 0, F.greatest(noise / between - 1, F.lit(0.0))).otherwise(0.0)
    ).first()
    shrunk = (F.col("n_failed") + F.lit((mean or 0.0) * (weight or 0.0))) / (F.col("n_docs") + F.lit(weight or 0.0))
    return hosts.withColumn("host_failure_rate", shrunk).withColumn("host_kept", shrunk <= MAX_HOST_FAILURE)


def with_verdicts(judged: DataFrame) -> DataFrame:
    """``judged`` (host, base_failed and others) with its hosts' rates and verdicts, and kept."""
    hosts = save(host_verdicts(judged), "host-verdicts").withColumnRenamed("host", "judged_host")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("host_kept")
    )


def quality_report(docs: DataFrame, host_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, base_failed, host_failure_rate, kept."""
    texts = docs.select(column(id_col).alias("doc_id"), column(host_col).alias("host"), column(text_col).alias("text"))
    return with_verdicts(save(text_counts(texts), "text-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_failure_rate", "kept",
    )


def keep_good(docs: DataFrame, host_col: str, text_col: str = "text") -> DataFrame:
    """The documents that pass their own rules and their host's, with all their columns."""
    rows = docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
        column(host_col).alias("host"),
        words(whole(text_col)).alias("_words"),
    )
    judged = with_repeated_words(rows).select(
        "row", "host", base_failed(F.size("_words"), F.col("n_repeat_words")).alias("base_failed")
    )
    return with_verdicts(save(judged, "judged-texts")).filter("kept").select("row.*")
