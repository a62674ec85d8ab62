"""Append-only versioned tables for streaming sinks.

Parquet has no MERGE.  Each micro-batch therefore appends its rows, one per
key with that key's version (a change-log position or the batch id), and the
current table is the highest version per key.  Nothing is ever rewritten or
removed: keeping the highest version is idempotent and order-independent, so
a micro-batch that Structured Streaming replays after a stop (same batch id,
same rows) leaves the current table exactly as one application would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise.session import path_exists


def keep_latest(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """One row per key: the row with the highest ``version`` (a partial
    aggregate over a struct led by the version)."""
    payload = [c for c in df.columns if c not in key and c != version]
    top = F.max(F.struct(version, *payload)).alias("_top")
    return df.groupBy(*key).agg(top).select(*key, f"_top.{version}", *[f"_top.{c}" for c in payload])


def append_versions(batch: DataFrame, target: str, key: list[str], version: str, partition: str) -> None:
    """Append the latest row per key of ``batch`` to the table at ``target``,
    partitioned by ``partition`` (a function of the key)."""
    keep_latest(batch, key, version).write.mode("append").partitionBy(partition).parquet(target)


def current_versions(spark: SparkSession, target: str, key: list[str], version: str,
                     schema: StructType) -> DataFrame | None:
    """The current table: the highest version per key, or None before the
    first append.  ``schema`` is the appended rows' schema."""
    if not path_exists(spark, target):
        return None
    return keep_latest(spark.read.schema(schema).parquet(target), key, version)


def compact_versions(spark: SparkSession, target: str, key: list[str], version: str,
                     schema: StructType, partition: str, out: str) -> None:
    """Write the current table of ``target`` (one row per key) to the new
    folder ``out``.  The old table is left in place; once ``out`` is complete
    the caller points readers and later appends at it."""
    current = current_versions(spark, target, key, version, schema)
    if current is None:
        return
    current.write.mode("errorifexists").partitionBy(partition).parquet(out)
