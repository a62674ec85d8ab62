"""Parallel JDBC reader for the events table.

Connection options (URL, user, password, driver) always come from the caller;
nothing about a database is stored in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.schema import EVENT_COLUMNS, EVENT_FIELDS

# Spark type names used to override the database's own column mapping.
_JDBC_TYPES = {"bigint": "BIGINT", "string": "STRING", "timestamp_ntz": "TIMESTAMP_NTZ"}


def custom_schema() -> str:
    """The ``customSchema`` option that maps every column to its fixed type."""
    return ", ".join(f"{name} {_JDBC_TYPES[t.simpleString()]}" for name, t in EVENT_FIELDS)


def rec_id_bounds(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> tuple[int, int]:
    """Lowest and highest ``rec_id``, computed by the database itself."""
    bounds = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f"SELECT MIN(rec_id) AS lo, MAX(rec_id) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the events table in ``num_partitions`` parallel ``rec_id`` ranges.

    Spark's range split leaves the first range open below and the last open
    above, so every row is read exactly once whatever the bounds; the bounds
    only balance the ranges.  Times arrive as ``timestamp_ntz`` with their
    stored wall-clock value, integers as ``bigint``, columns in the fixed
    order.  Exact repeats in the source stay repeated.
    """
    options = dict(options or {})
    lo, hi = bounds if bounds is not None else rec_id_bounds(spark, url, table, options)
    reader = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .option("customSchema", custom_schema())
        .option("partitionColumn", "rec_id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, num_partitions)))
    )
    return reader.load().select(*EVENT_COLUMNS)


def write_events_jdbc(ev: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                      mode: str = "append") -> None:
    """Save events to a database table (each partition writes in parallel)."""
    ev.select(*EVENT_COLUMNS).write.format("jdbc").options(**(options or {})).option(
        "url", url
    ).option("dbtable", table).mode(mode).save()
