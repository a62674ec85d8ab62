"""Selections, totals and reports over a table folder.

Every function takes a session and a folder holding ``clock_events.parquet``
(and ``employee_master.parquet`` where needed) and returns a lazy DataFrame.
Row filters are applied before de-duplication so they reach the Parquet scan
(copies share every value, so they pass or fail a filter together).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import is_shift, on_days, since_day
from shiftwise.operators import breaks, durations, employees, intervals, rollover, selection
from shiftwise.plans import defaults
from shiftwise.policy import DEFAULT_POLICY
from shiftwise.session import new_run_dir
from shiftwise.sources import events as sources
from shiftwise.sources.sinks import read_table, save_table


# Columns the break totals read.
BREAK_COLUMNS = ["rec_id", "emp_id", "UpdatedAt", "Event_type", "Event", "Event_Duration"]
# Columns the calculators read.
CALC_COLUMNS = ["rec_id", "CreatedAt", "UpdatedAt", "Event_Duration", "Adjustment", "Adj_Type",
                "Billable", "Payable"]
# Columns of an interval: who, what and when.
INTERVAL_COLUMNS = ["rec_id", "emp_id", "Event_type", "Event", "CreatedAt", "UpdatedAt",
                    "Event_Duration", "Site_Location"]
LEDGER_COLUMNS = ["std_bill_dur", "grav_bill_duration", "std_payroll_dur", "grav_payroll_dur"]


def events(spark: SparkSession, data_dir: str, where: Column | None = None,
           full_rows: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The folder's events, optionally filtered, one row per ``rec_id``.

    ``where`` runs before the de-duplication, so it reaches the Parquet scan
    and only the selected rows are shuffled.  Callers pass the same row
    selection their operator applies; the operator applies it again, which
    changes nothing.  ``full_rows`` picks the de-duplication for results that
    keep every column; ``columns`` keeps only those columns (with rec_id) and
    de-duplicates them the same way, which is cheaper than de-duplicating by
    id when the operator needs few columns.
    """
    ev = sources.read_events(spark, sources.table_path(data_dir, "clock_events"))
    if where is not None:
        ev = ev.filter(where)
    if columns is not None:
        return sources.dedupe_full_rows(ev.select(*dict.fromkeys(["rec_id", *columns])))
    return sources.dedupe_full_rows(ev) if full_rows else sources.dedupe_events(ev)


def _with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows, for results that repeated rows cannot change: a lowest
    or highest value, or a set."""
    return sources.read_events(spark, sources.table_path(data_dir, "clock_events"))


def _ended(spark: SparkSession, data_dir: str, first_day, last_day,
           columns: list[str] | None = BREAK_COLUMNS) -> DataFrame:
    return events(spark, data_dir, on_days("UpdatedAt", first_day, last_day), columns=columns)


def _closed(spark: SparkSession, data_dir: str, shifts_only: bool = False,
            columns: list[str] | None = None) -> DataFrame:
    cond = F.col("UpdatedAt").isNotNull()
    return events(spark, data_dir, cond & is_shift() if shifts_only else cond, columns=columns)


def _started(spark: SparkSession, data_dir: str, day) -> DataFrame:
    return events(spark, data_dir, on_days("CreatedAt", day))


def employee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's employee master, as stored."""
    return sources.read_employees(spark, sources.table_path(data_dir, "employee_master"))


# Selections -----------------------------------------------------------------


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table with one row per ``rec_id``."""
    return events(spark, data_dir, full_rows=True)


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift and break tags of every event, case ignored."""
    return selection.classify_events(events(spark, data_dir, columns=["Event_type", "Event"]))


def open_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events still running (no end time) of known employees."""
    return selection.open_events(events(spark, data_dir, F.col("UpdatedAt").isNull(), full_rows=True))


def closed_on(spark: SparkSession, data_dir: str, day=defaults.DAY) -> DataFrame:
    """Events that ended on ``day``."""
    return selection.closed_on(events(spark, data_dir, on_days("UpdatedAt", day), full_rows=True), day)


def closed_since(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                 days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Events that ended on or after the run's date minus ``days``."""
    first = breaks.run_date(as_of) - _dt.timedelta(days=days)
    return selection.closed_since(events(spark, data_dir, since_day("UpdatedAt", first), full_rows=True), as_of, days)


def pending_events(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Events the calculator would process at ``as_of``."""
    return durations.pending_events(
        events(spark, data_dir, durations.pending_condition(as_of), full_rows=True), as_of
    )


def pending_events_legacy(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Events the legacy calculator would process at ``as_of``."""
    return durations.pending_events_legacy(
        events(spark, data_dir, durations.legacy_pending_condition(as_of), full_rows=True), as_of
    )


def open_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with open events and how many they have."""
    return selection.open_employees(events(spark, data_dir, F.col("UpdatedAt").isNull(), columns=["emp_id", "UpdatedAt"]))


def open_event_aging(spark: SparkSession, data_dir: str, as_of=defaults.EXPORT_TIME) -> DataFrame:
    """Age in seconds and midnights crossed of every open event at ``as_of``."""
    return selection.open_event_aging(
        events(spark, data_dir, F.col("UpdatedAt").isNull(), columns=["emp_id", "Event", "CreatedAt", "UpdatedAt"]), as_of
    )


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed events whose stored duration is missing, negative or disagrees with their times."""
    return selection.duration_mismatches(events(
        spark, data_dir, columns=["emp_id", "CreatedAt", "UpdatedAt", "Event_Duration"]))


def unsplit_overnight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed events that run past midnight without being split."""
    return selection.unsplit_overnight_rows(events(
        spark, data_dir, columns=["emp_id", "Event", "CreatedAt", "UpdatedAt"]))


# Break totals -----------------------------------------------------------------


def daily_totals(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                 last_day=defaults.LAST_DAY) -> DataFrame:
    """Shift and break seconds per employee and end date."""
    return breaks.daily_totals(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def excess_breaks(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                  last_day=defaults.LAST_DAY) -> DataFrame:
    """Employee-days over their break allowance, with tier and deduction."""
    return breaks.excess_breaks(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def missed_breaks(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                  last_day=defaults.LAST_DAY) -> DataFrame:
    """Employee-days with over six hours of shifts and no break of ten minutes."""
    return breaks.missed_breaks(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def break_tier_daily_counts(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                            last_day=defaults.LAST_DAY) -> DataFrame:
    """Flagged employees, deductions and break seconds per day and tier."""
    return breaks.break_tier_daily_counts(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def latest_shift(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                 last_day=defaults.LAST_DAY) -> DataFrame:
    """Highest-id shift of each employee-day."""
    return breaks.latest_shift(_with_copies(spark, data_dir), first_day, last_day)


def latest_break(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                 last_day=defaults.LAST_DAY) -> DataFrame:
    """Highest-id break of each employee-day."""
    return breaks.latest_break(_with_copies(spark, data_dir), first_day, last_day)


def adjustment_report(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                      last_day=defaults.LAST_DAY) -> DataFrame:
    """Rows the break adjuster modifies per day, with the day's flagged count."""
    return breaks.adjustment_report(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def daily_break_totals(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                       last_day=defaults.LAST_DAY) -> DataFrame:
    """Legacy totals over break rows per employee and end date."""
    return breaks.daily_break_totals(_ended(spark, data_dir, first_day, last_day), first_day, last_day).select(
        "emp_id", "work_date", "break_id", "shift_s", "break_s"
    )


def attach_latest_shift(spark: SparkSession, data_dir: str, first_day=defaults.FIRST_DAY,
                        last_day=defaults.LAST_DAY) -> DataFrame:
    """Legacy break groups with the latest row named shift."""
    return breaks.attach_latest_shift(_ended(spark, data_dir, first_day, last_day), first_day, last_day)


def record_net_totals(spark: SparkSession, data_dir: str, day=defaults.DAY) -> DataFrame:
    """Per-record raw and net shift and break seconds of rows ended on ``day``."""
    return breaks.record_net_totals(_ended(spark, data_dir, day, day, BREAK_COLUMNS + ["Adjustment"]), day)


# Durations --------------------------------------------------------------------


def split_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and graveyard seconds of every closed event."""
    return durations.split_durations(_closed(spark, data_dir, columns=CALC_COLUMNS))


def apply_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets of every closed event after its adjustment."""
    return durations.apply_adjustments(_closed(spark, data_dir, columns=CALC_COLUMNS))


def stored_bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed events whose stored buckets differ from the live split."""
    return durations.stored_bucket_drift(_closed(
        spark, data_dir, columns=CALC_COLUMNS + ["emp_id", "std_hours_duration", "graveyard_duration"]))


def stored_ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledgers that differ from a fresh live calculation."""
    return durations.stored_ledger_drift(_closed(spark, data_dir, columns=CALC_COLUMNS + ["emp_id"] + LEDGER_COLUMNS))


def billing_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed billing and payroll seconds of every closed event."""
    return durations.billing_payroll(_closed(spark, data_dir, columns=CALC_COLUMNS))


def split_durations_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy standard and graveyard seconds of every event."""
    return durations.split_durations_legacy(events(spark, data_dir, columns=CALC_COLUMNS))


def billing_payroll_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy signed ledgers of every event."""
    return durations.billing_payroll_legacy(events(spark, data_dir, columns=CALC_COLUMNS))


def calculation_report(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Status of every event the calculator would process at ``as_of``."""
    return durations.calculation_report(events(
        spark, data_dir, durations.pending_condition(as_of),
        columns=CALC_COLUMNS + ["std_hours_duration", "graveyard_duration"]), as_of)


# Rollover pieces ----------------------------------------------------------------


def close_open_events(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The whole table with open events closed one second before midnight."""
    return rollover.close_open_events(events(spark, data_dir, full_rows=True), as_of)


def continuation_shifts(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The open shifts the rollover at ``as_of`` creates."""
    return rollover.continuation_shifts(_with_copies(spark, data_dir), employee_master(spark, data_dir), as_of)


def rollover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees the rollover acts on and whether the master knows them."""
    return rollover.rollover_report(events(spark, data_dir, F.col("UpdatedAt").isNull(), columns=["emp_id", "UpdatedAt"]),
                                    employee_master(spark, data_dir))


# Employees --------------------------------------------------------------------


def enrich_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master attributes of every employee seen in the events."""
    return employees.enrich_employees(_with_copies(spark, data_dir), employee_master(spark, data_dir))


def unknown_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids of the events that the master does not know."""
    return employees.unknown_employees(events(spark, data_dir, columns=["emp_id", "CreatedAt"]),
                                       employee_master(spark, data_dir))


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master ids listed more than once and how many versions they hold."""
    return employees.duplicate_employee_ids(employee_master(spark, data_dir))


def employee_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event attributes that differ from the employee master."""
    return employees.employee_attribute_drift(
        events(spark, data_dir, F.col("emp_id").isNotNull(),
               columns=["emp_id", "Campaign_Name", "Lob", "Team", "Site_Location", "Role"]),
        employee_master(spark, data_dir),
    )


# Audits -------------------------------------------------------------------------


def audit_force_closed(spark: SparkSession, data_dir: str, day=defaults.DAY,
                       marker: str = DEFAULT_POLICY.force_close_marker) -> DataFrame:
    """Events started on ``day`` whose comment says that the force-close job closed them."""
    return selection.audit_force_closed(_started(spark, data_dir, day), day, marker).select(
        "rec_id", "emp_id", "CreatedAt", "UpdatedAt", "Comment"
    )


def audit_auto_adjusted(spark: SparkSession, data_dir: str, day=defaults.DAY) -> DataFrame:
    """Events started on ``day`` that the automatic adjuster changed."""
    return selection.audit_auto_adjusted(_started(spark, data_dir, day), day).select(
        "rec_id", "emp_id", "CreatedAt", "UpdatedAt", "Adjustment", "Adjuster", "adj_time", "Comment"
    )


def daily_verification(spark: SparkSession, data_dir: str, day=defaults.DAY,
                       out_dir: str | None = None) -> DataFrame:
    """Write the day's supervisor check list and return it."""
    out_dir = out_dir or new_run_dir(spark, "daily_verification")
    result = selection.daily_verification(_started(spark, data_dir, day), day)
    path = f"{out_dir}/day={day}"
    save_table(result, path)
    return read_table(spark, path, like=result)


# Intervals ----------------------------------------------------------------------


def overlapping_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed shifts overlapping other shifts of the same employee."""
    return intervals.overlapping_events(_closed(spark, data_dir, True, INTERVAL_COLUMNS))


def merge_work_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous periods of recorded time per employee."""
    return intervals.merge_work_intervals(_closed(spark, data_dir, False, INTERVAL_COLUMNS))


def missed_rest_periods(spark: SparkSession, data_dir: str, min_rest_h: int = 11) -> DataFrame:
    """Duties that left their employee without a full rest within 24 hours."""
    return intervals.missed_rest_periods(_closed(spark, data_dir, shifts_only=True, columns=INTERVAL_COLUMNS), min_rest_h)


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees on shift and shift seconds per site and clock hour."""
    return intervals.hourly_staffing(_closed(spark, data_dir, True, INTERVAL_COLUMNS))


def shift_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts far shorter or longer than the employee's median shift."""
    return intervals.shift_length_outliers(_closed(spark, data_dir, True, INTERVAL_COLUMNS))


def activities_outside_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks and other activities not fully covered by shifts of the employee."""
    return intervals.activities_outside_shifts(events(spark, data_dir, columns=INTERVAL_COLUMNS))


# Checks of the nightly job ------------------------------------------------------


def rollover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees the rollover closed at midnight who have no event on the new day."""
    return rollover.rollover_gaps(events(spark, data_dir, columns=["emp_id", "CreatedAt", "UpdatedAt", "Event_type"]))
