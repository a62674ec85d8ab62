"""Batch jobs over the change log and the audit of the nightly run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import date_literal, on_days
from shiftwise.operators import changes
from shiftwise.plans import defaults
from shiftwise.plans.nightly import daily_job
from shiftwise.session import find_paths, new_run_dir
from shiftwise.sources.events import (
    dedupe_changes,
    dedupe_full_rows,
    read_adjustment_changes,
    read_changes,
    read_employees,
    read_events,
    table_path,
)
from shiftwise.sources.sinks import read_saved_events, read_table, save_events, save_table
from shiftwise.schema import CHANGE_COLUMNS


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_changes(read_changes(spark, table_path(data_dir, "clock_event_changes")))


def _change_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's positions, ops and times without the row images: repeated
    deliveries are exact copies, so a hash distinct after a shuffle on the
    log position removes them."""
    ch = read_changes(spark, table_path(data_dir, "clock_event_changes"))
    return ch.select(*POSITION_COLUMNS).repartition("change_id").distinct()


POSITION_COLUMNS = ["change_id", "rec_id", "op", "change_ts", "ingested_at"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_full_rows(read_events(spark, table_path(data_dir, "clock_events")))


def apply_event_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the events table with the change log merged in and return it."""
    out_dir = out_dir or new_run_dir(spark, "apply_event_changes")
    # The latest change of a row is the same with repeated deliveries.
    log = read_changes(spark, table_path(data_dir, "clock_event_changes"))
    merged = changes.apply_event_changes(_events(spark, data_dir), log)
    save_events(merged, f"{out_dir}/events")
    return read_saved_events(spark, f"{out_dir}/events")


def late_changes(spark: SparkSession, data_dir: str, max_lag_s: int = defaults.MAX_LAG_SECONDS) -> DataFrame:
    """Changes that landed more than ``max_lag_s`` seconds after their commit."""
    return changes.late_changes(_change_positions(spark, data_dir), max_lag_s)


def change_feed_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List the changes that cannot be applied cleanly and write them, with
    their full rows, to a quarantine table; return the list."""
    out_dir = out_dir or new_run_dir(spark, "change_feed_validation")
    ch = _changes(spark, data_dir)
    issues = changes.change_feed_issues(_change_positions(spark, data_dir))
    save_table(issues, f"{out_dir}/issues")
    listed = read_table(spark, f"{out_dir}/issues", like=issues)
    save_table(
        ch.join(listed.select("change_id", "issue"), "change_id").select(*CHANGE_COLUMNS, "issue"),
        f"{out_dir}/quarantine",
    )
    return listed


def event_change_audit(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Run the nightly job and write, next to its output, the audit of every
    value it changed or inserted.

    Only the rows that the job worked on are compared: it copies all others as they are.
    """
    out_dir = out_dir or new_run_dir(spark, "event_change_audit")
    ev = read_events(spark, table_path(data_dir, "clock_events"))
    emp = read_employees(spark, table_path(data_dir, "employee_master"))
    daily_job(spark, ev, emp, f"{out_dir}/run", as_of)
    before, after = (read_table(spark, f"{out_dir}/run/{rows}", like=ev) for rows in ("rows_before", "rows_after"))
    audit = changes.change_audit(before, after)
    save_table(audit, f"{out_dir}/audit")
    return read_table(spark, f"{out_dir}/audit", like=audit)


def build_event_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history table that the change log describes and return it."""
    out_dir = out_dir or new_run_dir(spark, "build_event_history")
    history = changes.event_history(_changes(spark, data_dir))
    save_table(history, f"{out_dir}/history")
    return read_table(spark, f"{out_dir}/history", like=history)


def adjustment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic break adjustments that a team lead later changed or removed."""
    entries = read_adjustment_changes(spark, table_path(data_dir, "adjustment_changes")).dropDuplicates(["change_id"])
    # Copies of an event share their employee.
    return changes.adjustment_reversals(entries, read_events(spark, table_path(data_dir, "clock_events")))


IMAGE = "struct<change_id: bigint, emp_id: string, work_date: date, payroll_s: bigint, bill_s: bigint>"


def _last_step(spark: SparkSession, out_dir: str) -> tuple[str, str | None]:
    """The last landing date that is complete under ``out_dir``, and its step's folder."""
    done = {}
    for path in find_paths(spark, f"{out_dir}/through=*/step-*/totals/_SUCCESS"):
        folder = path.removesuffix("/totals/_SUCCESS")
        day = folder.rpartition("/through=")[2].partition("/")[0]
        done[day] = min(done.get(day, folder), folder)  # a repeated step has the same rows
    return max(done.items(), default=("0001-01-01", None))


def ledger_totals_from_changes(spark: SparkSession, data_dir: str, through=None, out_dir: str | None = None) -> DataFrame:
    """Bring the billing and payroll totals per employee-day up to date with the
    changes landed up to the date ``through`` (all, if None), and return the log
    of what every batch changed.

    A batch is what landed on one date; pass ``through`` only dates that are over.
    A run takes all batches that are due in one pass, whatever their number, and
    saves the images and totals that the next run begins with.  Called again with
    the same ``out_dir``, it goes on after the last date that was saved, so no
    batch counts twice, and only the changes landed since are read in full.
    """
    out_dir = out_dir or new_run_dir(spark, "ledger_totals_from_changes")
    landed = F.to_date("ingested_at")
    log = read_changes(spark, table_path(data_dir, "clock_event_changes"))
    last, step = _last_step(spark, out_dir)
    due = log.filter(on_days("ingested_at", last, through or "9998-12-31") & (landed > date_literal(last)))
    day = due.select(F.max(landed)).first()[0]
    if day:
        known_images, known_totals = (
            spark.read.schema(schema).parquet(f"{step}/{name}") if step else spark.createDataFrame([], schema)
            for name, schema in (("images", f"rec_id bigint, image {IMAGE}"),
                                 ("totals", "emp_id string, work_date date, payroll_s bigint, bill_s bigint"))
        )
        new = f"{out_dir}/through={day}/step-{uuid.uuid4().hex[:12]}"
        save_table(changes.ledger_images(due), f"{new}/landed")
        images = read_table(spark, f"{new}/landed")
        save_table(changes.ledger_corrections(known_images, images), f"{new}/corrections")
        corrections = read_table(spark, f"{new}/corrections")
        save_table(changes.ledger_changes(known_totals, corrections), f"{new}/log")
        save_table(known_images.unionByName(images.drop("batch_date")).groupBy("rec_id").agg(F.max("image").alias("image")),
                   f"{new}/images")
        # The totals come last: with them, the step is complete.
        save_table(known_totals.unionByName(corrections.drop("batch_date")).groupBy("emp_id", "work_date")
                   .agg(F.sum("payroll_s").alias("payroll_s"), F.sum("bill_s").alias("bill_s")), f"{new}/totals")
    return _ledger_log(spark, out_dir)


LEDGER_LOG = ("batch_date date, emp_id string, work_date date, payroll_s bigint, payroll_change_s bigint, "
              "bill_s bigint, bill_change_s bigint")


def _ledger_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """What all completed steps changed."""
    steps = {}
    for path in sorted(find_paths(spark, f"{out_dir}/through=*/step-*/totals/_SUCCESS"), reverse=True):
        folder = path.removesuffix("/totals/_SUCCESS")
        steps[folder.rpartition("/step-")[0]] = f"{folder}/log"
    if not steps:
        return spark.createDataFrame([], LEDGER_LOG)
    return spark.read.schema(LEDGER_LOG).parquet(*steps.values())
