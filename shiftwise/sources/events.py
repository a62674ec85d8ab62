"""Readers for the events table, the employee master and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.schema import (
    ADJUSTMENT_CHANGE_SCHEMA,
    CHANGE_COLUMNS,
    CHANGE_SCHEMA,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    schema_problems,
)


class SchemaMismatch(ValueError):
    """A source file lacks a column or holds one of another type."""


def _checked(df: DataFrame, expected, columns: list[str], what: str) -> DataFrame:
    problems = schema_problems(df.schema, expected)
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*columns)


def table_path(folder: str, table: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Events with the fixed 30-column schema, as stored (copies included).

    The file's own schema is checked first: a missing column or one of
    another type raises ``SchemaMismatch`` before any data is read.
    """
    return _checked(spark.read.parquet(path), EVENT_SCHEMA, EVENT_COLUMNS, path)


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    """The employee master: id and five attributes, as stored."""
    return _checked(spark.read.parquet(path), EMPLOYEE_SCHEMA, EMPLOYEE_COLUMNS, path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change log: position, commit and landing times, op and the image."""
    return _checked(spark.read.parquet(path), CHANGE_SCHEMA, CHANGE_COLUMNS, path)


def read_adjustment_changes(spark: SparkSession, path: str) -> DataFrame:
    """The log of writes to the adjustments of events."""
    return _checked(spark.read.parquet(path), ADJUSTMENT_CHANGE_SCHEMA, ADJUSTMENT_CHANGE_SCHEMA.names, path)


def dedupe_events(ev: DataFrame) -> DataFrame:
    """One row per ``rec_id``.

    Sources without an enforced key deliver some rows twice as exact copies,
    so keeping any one row per id is exact.  The de-duplication is a partial
    aggregate on ``rec_id``: copies in one input split combine before the
    shuffle, and since ids are near-unique the shuffle is free of skew.
    Apply it after row filters (copies pass or fail a filter together) so the
    filter still reaches the Parquet scan.
    """
    return ev.dropDuplicates(["rec_id"])


def dedupe_full_rows(ev: DataFrame) -> DataFrame:
    """One row per ``rec_id`` when every column is kept.

    Rows sharing an id are exact copies, so a distinct over whole rows is
    exact.  Shuffling on ``rec_id`` first places all copies of a row in one
    task and lets the distinct run as a hash aggregate without a second
    shuffle; the result stays partitioned by ``rec_id``.  Prefer
    ``dedupe_events`` when only a few columns are needed: it lets column
    pruning through.
    """
    return ev.repartition("rec_id").distinct()


def clustered_events(ev: DataFrame) -> DataFrame:
    """One row per ``rec_id``, in ranges of start date and id.

    For tables that are written partitioned by start date: the shuffle that
    brings the copies of a row together also puts each date in few tasks, so
    ``save_events`` needs no other (pass it ``clustered=False``).
    """
    day = F.to_date("CreatedAt")
    return ev.withColumn("_day", day).repartitionByRange("_day", "rec_id").distinct().drop("_day")


def dedupe_changes(ch: DataFrame) -> DataFrame:
    """One row per ``change_id`` (repeated deliveries are exact copies)."""
    return ch.dropDuplicates(["change_id"])


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Checked events of a table folder, one row per id, every column."""
    return dedupe_full_rows(read_events(spark, table_path(folder, "clock_events")))
