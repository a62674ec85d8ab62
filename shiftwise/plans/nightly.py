"""The nightly jobs: rollover, break adjustment, duration calculation.

Each job reads a table folder (``clock_events.parquet`` and
``employee_master.parquet``), de-duplicates the events, writes its new events
table and its report into a fresh run folder under the session's shared work
folder, and returns the written table read back.

``run_daily`` chains the three steps on one saved snapshot of the input.  The steps
get only the rows that a night works on; all others are copied to the new table.
``backfill_daily_runs`` replays it day by day, saving every day so that a
stopped backfill resumes after the last completed day.  A day changes few start
dates, so only those are written; the others stay in the folders of earlier days.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import on_days
from shiftwise.operators import breaks, durations, payroll, rollover
from shiftwise.plans import defaults
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.session import find_paths, new_run_dir
from shiftwise.sources.events import clustered_events, read_employees, read_events, table_path
from shiftwise.sources.sinks import (
    NO_DATE,
    event_partitions,
    read_event_partitions,
    read_saved_events,
    read_table,
    save_events,
    save_table,
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ev = read_events(spark, table_path(data_dir, "clock_events"))
    emp = read_employees(spark, table_path(data_dir, "employee_master"))
    return ev, emp


def _snapshot(spark: SparkSession, ev: DataFrame, out_dir: str) -> DataFrame:
    """Save ``ev`` once and read it back: every branch of a job then reads
    the same rows, de-duplicated once, with filters pushed to the scan."""
    save_events(clustered_events(ev), f"{out_dir}/snapshot", clustered=False)
    return read_saved_events(spark, f"{out_dir}/snapshot")


def _saved(df: DataFrame, path: str) -> DataFrame:
    save_table(df, path)
    return read_table(df.sparkSession, path, like=df)


# The steps.  Each saves its report and returns its changes to the table as a
# plan, so a job of several steps writes the whole table once. ------------------


def _roll_over(ev: DataFrame, emp: DataFrame, out_dir: str, as_of, policy: Policy,
               table: DataFrame | None = None, reported: DataFrame | None = None) -> DataFrame:
    save_table(rollover.rollover_report(ev if reported is None else reported, emp), f"{out_dir}/rollover_report")
    return rollover.roll_over_shifts(ev, emp, as_of, policy, table=table)


def _adjust(ev: DataFrame, out_dir: str, as_of, policy: Policy) -> DataFrame:
    day = breaks.previous_day(as_of)
    report = _saved(breaks.adjustment_report(ev, day, day, policy), f"{out_dir}/adjustment_report")
    return breaks.adjust_excess_breaks(ev, as_of, policy, targets=report)


def _calculate(ev: DataFrame, out_dir: str, as_of, policy: Policy) -> DataFrame:
    save_table(durations.calculation_report(ev, as_of, policy), f"{out_dir}/calculation_report")
    return durations.calculate_durations(ev, as_of, policy)


def _adjust_and_calculate(ev: DataFrame, out_dir: str, as_of, policy: Policy) -> DataFrame:
    return _calculate(_adjust(ev, out_dir, as_of, policy), out_dir, as_of, policy)


def _written(spark: SparkSession, ev: DataFrame, out_dir: str) -> DataFrame:
    """Write the job's events table last: a complete one means a complete run."""
    save_events(ev, f"{out_dir}/events", clustered=False)
    return read_saved_events(spark, f"{out_dir}/events")


def daily_job(spark: SparkSession, ev: DataFrame, emp: DataFrame, out_dir: str, as_of,
              policy: Policy = DEFAULT_POLICY, take_snapshot: bool = True) -> DataFrame:
    """Rollover, then yesterday's break adjustment, then calculation.

    Events and employees are first saved as a snapshot, so all three steps
    see the same rows even when the source changes while the job runs.  Pass
    ``take_snapshot=False`` when both are already saved, immutable tables.

    The rows that the steps work on are also saved apart, as they were
    (``rows_before``) and as they are now, with the new shifts (``rows_after``).
    """
    if take_snapshot:
        ev = _snapshot(spark, ev, out_dir)
        emp = _saved(emp, f"{out_dir}/employees")
    works_on = _works_on(as_of, policy)
    before = _saved(ev.filter(works_on), f"{out_dir}/rows_before")
    rolled = _saved(_roll_over(before, emp, out_dir, as_of, policy, table=ev), f"{out_dir}/rows_rolled_over")
    after = _saved(_adjust_and_calculate(rolled, out_dir, as_of, policy), f"{out_dir}/rows_after")
    return _written(spark, ev.filter(~works_on).unionByName(after), out_dir)


def _works_on(as_of, policy: Policy) -> Column:
    """Rows that a step of the night reads or changes: open ones, those that ended
    the day before and those whose durations are due."""
    ended = on_days("UpdatedAt", breaks.previous_day(as_of))
    return F.coalesce(F.col("UpdatedAt").isNull() | ended | durations.pending_condition(as_of, policy), F.lit(False))


def _dates_to_write(ev: DataFrame, as_of, policy: Policy) -> set[str]:
    """Start dates of all rows that the night's steps read or change, and the
    new day, which gets the continued shifts."""
    to_close = F.col("UpdatedAt").isNull() & F.col("emp_id").isNotNull()
    to_adjust = on_days("UpdatedAt", breaks.previous_day(as_of))
    worked = ev.filter(to_close | to_adjust | durations.pending_condition(as_of, policy))
    dates = worked.select(F.to_date("CreatedAt").cast("string")).distinct().collect()
    return {day or NO_DATE for (day,) in dates} | {breaks.run_date(as_of).isoformat()}


def backfill_job(spark: SparkSession, ev: DataFrame, emp: DataFrame, out_dir: str,
                 first_day, last_day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replay the nightly job for each day from ``first_day`` to ``last_day``.

    Day d runs at d 00:05:00 on the table as day d - 1 left it and saves, under
    ``out_dir/day=<d>``, every start date in which it can change a row.  The table
    after a day consists of the latest folder of each start date.  Rerunning with
    the same ``out_dir`` skips the days whose events are complete and continues
    from the last one.
    """
    first = _dt.date.fromisoformat(str(first_day))
    last = _dt.date.fromisoformat(str(last_day))
    day, folders = first, {}
    while day <= last:
        # A fresh folder per attempt: a half-written earlier attempt is
        # never read or overwritten.
        attempts = f"{out_dir}/day={day.isoformat()}/attempt-"
        done = find_paths(spark, f"{attempts}*/events/_SUCCESS")
        if done:
            run_dir = min(done).removesuffix("/events/_SUCCESS")
        else:
            run_dir = f"{attempts}{uuid.uuid4().hex[:12]}"
            if day == first:
                _snapshot(spark, ev, run_dir)
                save_table(emp, f"{run_dir}/employees")
        if day == first:
            folders = event_partitions(spark, f"{run_dir}/snapshot")
            emp = read_table(spark, f"{run_dir}/employees", like=emp)
        if not done:
            as_of = f"{day.isoformat()} 00:05:00"
            ev = read_event_partitions(spark, [*folders.values()])
            dates = _dates_to_write(ev, as_of, policy)
            part = read_event_partitions(spark, [folder for date, folder in folders.items() if date in dates])
            rolled = _roll_over(part, emp, run_dir, as_of, policy, table=ev, reported=ev)
            save_events(_adjust_and_calculate(rolled, run_dir, as_of, policy), f"{run_dir}/events", clustered=False)
        folders |= event_partitions(spark, f"{run_dir}/events")
        day += _dt.timedelta(days=1)
    return read_event_partitions(spark, [*folders.values()]) if first <= last else ev


# Jobs over a table folder ---------------------------------------------------


def roll_over_shifts(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Midnight rollover of the folder's events at ``as_of``."""
    ev, emp = _inputs(spark, data_dir)
    out = new_run_dir(spark, "roll_over_shifts")
    emp = _saved(emp, f"{out}/employees")
    return _written(spark, _roll_over(_snapshot(spark, ev, out), emp, out, as_of, DEFAULT_POLICY), out)


def adjust_excess_breaks(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Yesterday's excess-break deduction on the folder's events."""
    ev, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "adjust_excess_breaks")
    return _written(spark, _adjust(_snapshot(spark, ev, out), out, as_of, DEFAULT_POLICY), out)


def calculate_durations(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Duration calculation of the folder's settled, uncalculated events."""
    ev, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "calculate_durations")
    return _written(spark, _calculate(clustered_events(ev), out, as_of, DEFAULT_POLICY), out)


def run_daily(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The nightly job on the folder's tables."""
    ev, emp = _inputs(spark, data_dir)
    return daily_job(spark, ev, emp, new_run_dir(spark, "run_daily"), as_of)


def backfill_daily_runs(spark: SparkSession, data_dir: str, first_day=defaults.BACKFILL_FIRST_DAY,
                        last_day=defaults.BACKFILL_LAST_DAY, out_dir: str | None = None) -> DataFrame:
    """Replay the nightly job over a date range; pass ``out_dir`` of a stopped
    backfill to resume it."""
    ev, emp = _inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "backfill_daily_runs")
    return backfill_job(spark, ev, emp, out_dir, first_day, last_day)


def force_close_events(spark: SparkSession, data_dir: str, as_of=defaults.EXPORT_TIME,
                       max_open_s: int = DEFAULT_POLICY.legacy_max_seconds,
                       marker: str = DEFAULT_POLICY.force_close_marker) -> DataFrame:
    """Close events left open too long; also saves the list of their ids."""
    ev, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "force_close_events")
    ev = _snapshot(spark, ev, out)
    save_table(ev.filter(rollover.overdue(as_of, max_open_s)).select("rec_id"), f"{out}/force_closed")
    return _written(spark, rollover.force_close_events(ev, as_of, max_open_s, marker), out)


def restate_payroll_period(spark: SparkSession, data_dir: str, first_day=defaults.PERIOD_FIRST_DAY,
                           last_day=defaults.PERIOD_LAST_DAY, out_dir: str | None = None) -> DataFrame:
    """Recalculate a past pay period under the current rules.

    Writes the whole events table with the period's break adjustments, buckets
    and ledgers restated, and returns each employee's correction.
    """
    ev, _ = _inputs(spark, data_dir)
    out = out_dir or new_run_dir(spark, "restate_payroll_period")
    ev = _snapshot(spark, ev, out)
    targets = _saved(breaks.adjustment_report(ev, first_day, last_day), f"{out}/adjustment_report")
    adjusted = payroll.adjust_period(ev, targets, first_day, last_day)
    report = _saved(payroll.restatement_report(adjusted, first_day, last_day), f"{out}/corrections")
    _written(spark, durations.recalculate(adjusted, on_days("UpdatedAt", first_day, last_day)), out)
    return report


def _legacy_job(spark: SparkSession, data_dir: str, job: str, fn) -> DataFrame:
    ev, _ = _inputs(spark, data_dir)
    out_dir = new_run_dir(spark, job)
    return _written(spark, fn(clustered_events(ev)), out_dir)


def adjust_breaks_lookback(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                           days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Legacy seven-day break adjustment, written as a new events table."""
    ev, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "adjust_breaks_lookback")
    return _written(spark, breaks.adjust_breaks_lookback(_snapshot(spark, ev, out), as_of, days), out)


def adjust_breaks_per_record(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Draft per-record break adjustment, written as a new events table."""
    return _legacy_job(spark, data_dir, "adjust_breaks_per_record",
                       lambda ev: breaks.adjust_breaks_per_record(ev, as_of))


def calculate_durations_legacy(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Legacy calculator, written as a new events table."""
    return _legacy_job(spark, data_dir, "calculate_durations_legacy",
                       lambda ev: durations.calculate_durations_legacy(ev, as_of))
