"""URL rules looked up in a Bloom filter cascade.

A rule is a host and the start of a path, like ``example.com/en/``; it fits the
host and its subdomains, and the longest rule that fits a URL decides.  The
keys a URL could match (each parent domain with each possible path start) are
tested in the row itself: the first level of the cascade encodes the listed
rules, the second the corpus's keys that the first takes for rules by mistake,
the third the rules that the second takes for mistakes, and so on until no key
of the corpus is judged wrongly.  So membership is exact for every key of the
corpus, and no URL is shuffled or joined.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text import column

ALLOW, BLOCK = "allow", "block"
# Rules of one list.  The whole cascade takes a few bytes for each rule and is
# part of the query plan, so longer lists are to be split by top-level domain.
MAX_RULES = 1_000_000
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between :// and the next / ? # or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ? or # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def candidate_keys(host_: Column, path_: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: each parent domain with each path start of a listed length."""
    labels = F.split(host_, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path_) >= n, F.substring(path_, 1, n)) for n in path_lengths]),
        lambda start: start.isNotNull(),
    )
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda start: F.concat(d, start))))


class Level:
    """One Bloom filter of the cascade, as a constant of the query plan."""

    def __init__(self, keys: DataFrame, n_keys: int, false_rate: float, number: int):
        self.number = number
        self.hashes = max(1, round(log2(1 / false_rate)))
        self.bits = 64 * ceil(max(64, n_keys * log(1 / false_rate) / log(2) ** 2) / 64)
        set_bits = keys.select(F.explode(F.array(*self._positions(F.col("key")))).alias("bit"))
        one = F.lit(1).cast("long")
        words = dict(
            set_bits.groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, (F.col("bit") % 64).cast("int"))))
            .collect()
        )
        text = ",".join(str(words.get(i, 0)) for i in range(self.bits // 64))
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        found = F.lit(True)
        for bit in self._positions(key):
            word = F.get(self.words, F.floor(bit / 64).cast("int"))
            found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return found


class Cascade:
    """Exact membership in ``listed`` for all keys of ``universe`` (both: column key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Level] = []
        inside, outside = listed.select("key").distinct(), universe.join(F.broadcast(listed), "key", "left_anti")
        n_inside = inside.count()
        n_outside = outside.agg(F.approx_count_distinct("key")).first()[0]
        if n_inside > MAX_RULES:
            raise ValueError(f"{n_inside} rules; one cascade takes up to {MAX_RULES}")
        # The first level lets about as many keys pass wrongly as there are rules,
        # which bounds all later levels by the size of the list.
        rate = min(0.5, max(n_inside, 1) / max(n_outside, 1))
        while n_inside:
            self.levels.append(Level(inside, n_inside, rate, len(self.levels)))
            wrong = outside.filter(self.levels[-1].holds(F.col("key"))).distinct()
            inside, outside = wrong, inside
            n_inside, rate = inside.count(), 0.5

    def holds(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.holds(key) & ~found
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has the columns rule and verdict (allow or block), each rule
    once.  URLs that no rule fits are allowed and have a null rule.  A null URL,
    or one without ``://``, has an empty host and path.
    """
    keys = rules.select(F.col("rule").alias("key"), "verdict")
    lengths = keys.select(F.length(F.regexp_extract("key", "(?s)/.*", 0)).alias("n")).distinct()
    lengths = sorted(row.n for row in lengths.collect())  # as many as the longest path has characters
    parts = pages.select(
        column(id_col).alias("page_id"), host(column(url_col)).alias("host"), path(column(url_col)).alias("path")
    )
    parts = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = parts.select(F.explode("keys").alias("key"))
    found = []
    for verdict in (ALLOW, BLOCK):
        cascade = Cascade(keys.filter(F.col("verdict") == verdict).select("key"), universe)
        found.append(F.transform(
            F.filter("keys", cascade.holds),
            lambda key: F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")),
        ))
    best = F.array_max(F.concat(*found))
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"),
    )
