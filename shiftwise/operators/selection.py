"""Row selections and per-row classifications of the events table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import (
    emp_key,
    is_break,
    is_shift,
    ntz_literal,
    on_days,
    seconds_between,
    since_day,
)
from shiftwise.operators.breaks import run_date
from shiftwise.policy import DEFAULT_POLICY, Policy


def _open():
    return F.col("UpdatedAt").isNull()


def classify_events(ev: DataFrame) -> DataFrame:
    """rec_id with is_shift (type) and is_break (event name), case ignored."""
    return ev.select("rec_id", is_shift().alias("is_shift"), is_break().alias("is_break"))


def open_events(ev: DataFrame) -> DataFrame:
    """Events still running: no end time and a known employee."""
    return ev.filter(_open() & F.col("emp_id").isNotNull())


def closed_on(ev: DataFrame, day) -> DataFrame:
    """Events that ended on ``day``."""
    return ev.filter(on_days("UpdatedAt", day))


def closed_since(ev: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Events that ended on or after the run's date minus ``days`` (no upper
    bound, so today's count too)."""
    return ev.filter(since_day("UpdatedAt", run_date(as_of) - _dt.timedelta(days=days)))


def lookup_events(ev: DataFrame, ids: DataFrame) -> DataFrame:
    """Events whose ``rec_id`` is listed in ``ids`` (column ``rec_id``).

    A semi join: unknown ids give nothing and repeated ids give one row.
    """
    return ev.join(ids.select("rec_id"), "rec_id", "left_semi")


def open_employees(ev: DataFrame) -> DataFrame:
    """Employees with an open event and how many they have (NULL id included)."""
    return (
        ev.filter(_open())
        .groupBy(emp_key().alias("emp_key"))
        .agg(F.min("emp_id").alias("emp_id"), F.count(F.lit(1)).alias("n_open"))
        .select("emp_id", "n_open")
    )


def audit_force_closed(ev: DataFrame, day, marker: str = DEFAULT_POLICY.force_close_marker) -> DataFrame:
    """Events started on ``day`` whose comment carries the force-close marker
    (substring, case ignored)."""
    return ev.filter(on_days("CreatedAt", day) & F.coalesce(
        F.upper("Comment").contains(F.lit(marker.upper())), F.lit(False)
    ))


def audit_auto_adjusted(ev: DataFrame, day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events started on ``day`` that the automatic adjuster changed."""
    return ev.filter(on_days("CreatedAt", day) & F.coalesce(
        F.upper("Adjuster") == F.lit(policy.adjuster.upper()), F.lit(False)
    ))


def daily_verification(ev: DataFrame, day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Supervisor check list: force-closed and auto-adjusted events started on
    ``day``, one row per (rec_id, category)."""
    cols = ["rec_id", "emp_id", "CreatedAt", "UpdatedAt", "Comment", "Adjuster"]
    marker = F.lit(policy.force_close_marker.upper())
    started = ev.filter(on_days("CreatedAt", day)).select(*cols)
    categories = F.array_compact(F.array(
        F.when(F.upper("Comment").contains(marker), F.lit("force_closed")),
        F.when(F.upper("Adjuster") == F.lit(policy.adjuster.upper()), F.lit("auto_adjusted")),
    ))
    return started.select(*cols, F.explode(categories).alias("category")).select(
        "rec_id", "category", "emp_id", "CreatedAt", "UpdatedAt", "Comment", "Adjuster"
    )


def open_event_aging(ev: DataFrame, as_of) -> DataFrame:
    """How long each open event has run at ``as_of`` and how many midnights
    it has crossed (NULL employee included)."""
    now = ntz_literal(as_of)
    return ev.filter(_open()).select(
        "rec_id", "emp_id", "Event", "CreatedAt",
        seconds_between(F.col("CreatedAt"), now).alias("age_s"),
        F.date_diff(F.to_date(now), F.to_date("CreatedAt")).cast("int").alias("midnights"),
    )


def duration_mismatches(ev: DataFrame) -> DataFrame:
    """Closed events whose stored duration is missing, negative or disagrees
    with their timestamps."""
    elapsed = seconds_between("CreatedAt", "UpdatedAt")
    closed = ev.filter(F.col("CreatedAt").isNotNull() & F.col("UpdatedAt").isNotNull()).select(
        "rec_id", "emp_id", elapsed.alias("elapsed_s"), "Event_Duration",
        (F.col("Event_Duration") - elapsed).alias("diff_s"),
    )
    kind = (
        F.when(F.col("Event_Duration").isNull(), "null_duration")
        .when(F.col("elapsed_s") < 0, "negative")
        .when(F.abs("diff_s") == 1, "off_by_one")
        .when(F.col("diff_s") != 0, "mismatch")
    )
    return closed.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def unsplit_overnight_rows(ev: DataFrame) -> DataFrame:
    """Closed events that run past midnight without being split."""
    start, end = F.to_date("CreatedAt"), F.to_date("UpdatedAt")
    return ev.filter(end > start).select(
        "rec_id", "emp_id", "Event", "CreatedAt", "UpdatedAt",
        F.date_diff(end, start).cast("int").alias("midnights"),
    )
