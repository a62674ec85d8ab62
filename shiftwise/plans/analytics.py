"""Ledger summaries and approximate analytics over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.operators import payroll, reports, staffing
from shiftwise.plans import defaults
from shiftwise.plans.tables import INTERVAL_COLUMNS, LEDGER_COLUMNS, events
from shiftwise.session import new_run_dir
from shiftwise.sources.events import read_events, table_path
from shiftwise.sources.sinks import read_table, save_table


def daily_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledgers per employee and start date, with uncalculated counts."""
    return reports.daily_shift_summary(events(spark, data_dir, columns=["emp_id", "CreatedAt", *LEDGER_COLUMNS]))


def campaign_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing and payroll seconds per campaign, line, site and start date."""
    return reports.campaign_daily_ledger(events(
        spark, data_dir, columns=["emp_id", "CreatedAt", "Campaign_Name", "Lob", "Site_Location", *LEDGER_COLUMNS]))


def labour_cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing and payroll seconds by site, campaign and team, with all subtotals."""
    return reports.labour_cost_subtotals(events(
        spark, data_dir, columns=["Site_Location", "Campaign_Name", "Team", *LEDGER_COLUMNS]))


def forecast_staffing(spark: SparkSession, data_dir: str, first_day=defaults.FORECAST_FIRST_DAY) -> DataFrame:
    """Employees expected on shift per site in every hour of the week from ``first_day``."""
    # Distinct employees: repeated rows change nothing.
    return staffing.forecast_staffing(read_events(spark, table_path(data_dir, "clock_events")), first_day)


def rolling_headcount(spark: SparkSession, data_dir: str, days: int = 28, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct employees over the ``days`` days up to each date.

    The daily sketches are saved as ``out_dir``/sketches; later windows of any
    length can be read from them with ``staffing.rolling_headcount``.
    """
    path = f"{out_dir or new_run_dir(spark, 'rolling_headcount')}/sketches"
    save_table(staffing.headcount_sketches(read_events(spark, table_path(data_dir, "clock_events"))), path)
    return staffing.rolling_headcount(read_table(spark, path), days)


def monthly_payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll seconds per employee and month of the event start."""
    return reports.monthly_payroll_totals(events(
        spark, data_dir, columns=["emp_id", "CreatedAt", "std_payroll_dur", "grav_payroll_dur"]))


def approx_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct employees starting an event each day."""
    # A distinct count is unaffected by repeated rows: read without de-duplication.
    return reports.approx_daily_headcount(read_events(spark, table_path(data_dir, "clock_events")))


def approx_shift_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile shift length per site."""
    return reports.approx_shift_length_quantiles(events(spark, data_dir, columns=INTERVAL_COLUMNS))


def approx_top_break_takers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The employees with the most break seconds."""
    return reports.top_break_takers(events(spark, data_dir, columns=["emp_id", "Event", "Event_Duration"]), k)


def weekly_overtime(spark: SparkSession, data_dir: str, weekly_hours: int = 40) -> DataFrame:
    """Payroll hours per employee and week above a weekly threshold."""
    return payroll.weekly_overtime(events(
        spark, data_dir, columns=["emp_id", "CreatedAt", *payroll.PAYROLL]), weekly_hours)
