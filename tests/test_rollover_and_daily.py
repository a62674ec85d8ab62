"""Rollover, audits, the nightly chain, backfill restarts and plan shapes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import breaks, durations, intervals, selection
from shiftwise.operators.changes import change_audit
from shiftwise.plans.changes import event_change_audit
from shiftwise.plans.nightly import backfill_job, daily_job
from shiftwise.session import find_paths, work_dir
from tests.events import by_id, closed, employees, events, ts

AS_OF = "2024-01-16 00:05:00"


def _open(rec_id, emp, start, event="shift", etype="shift"):
    return {"rec_id": rec_id, "emp_id": emp, "CreatedAt": ts(start), "Event_start_time": ts(start),
            "Event": event, "Event_type": etype}


@pytest.fixture(scope="module")
def rollover_input(spark):
    ev = events(spark, [
        _open(1, "E1", "2024-01-15 20:00:00"),
        _open(2, "E1", "2024-01-15 23:50:00", "BREAK", "aux"),
        _open(3, "E2", "2024-01-15 23:50:00", "BREAK", "aux"),
        _open(4, "E3", "2024-01-13 20:00:00"),
        _open(5, "E4", "2024-01-16 00:02:00"),
        _open(6, "E5", "2024-01-15 20:00:00"),
        _open(7, None, "2024-01-15 20:00:00"),
        closed(100, "E1", "2024-01-14 09:00:00", "2024-01-14 10:00:00", 3600),
    ])
    emp = employees(spark, [
        ("E1", "Care", "Orion", "C1", "Harbor", "agent"),
        ("E2", "Care", None, "C2", "Harbor", "agent"),
        ("E3", "Sales", "Falcon", "C3", "Delta", "agent"),
        ("e4", "Sales", "Falcon", "C3", "Delta", "lead"),
        ("E4", "Sales", "Falcon", "C3", "Delta", "agent"),
    ])
    return ev, emp


def test_audits_use_the_start_date(spark):
    # Comments and adjuster codes below are made up for the test.
    ev = events(spark, [
        closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Comment="closed by machete"),
        closed(2, "E1", "2024-01-15 11:00:00", "2024-01-15 12:00:00", 3600, Comment="Excess Break",
               Adjuster="Auto-Adjuster"),
        closed(3, "E1", "2024-01-14 22:00:00", "2024-01-15 01:00:00", 10800, Comment="Excess Break",
               Adjuster="Auto-Adjuster"),
        closed(4, "E1", "2024-01-15 13:00:00", "2024-01-15 14:00:00", 3600, Adjuster="supervisor"),
    ])
    day = "2024-01-15"
    assert {r["rec_id"] for r in selection.audit_force_closed(ev, day).collect()} == {1}
    assert {r["rec_id"] for r in selection.audit_auto_adjusted(ev, day).collect()} == {2}
    listed = {(r["rec_id"], r["category"]) for r in selection.daily_verification(ev, day).collect()}
    assert listed == {(1, "force_closed"), (2, "auto_adjusted")}


@pytest.fixture(scope="module")
def two_nights(spark):
    ev = events(spark, [
        {**_open(1, "E1", "2024-01-15 16:00:00"), "Billable": "TRUE", "Payable": "TRUE"},
        closed(2, "E1", "2024-01-15 18:00:00", "2024-01-15 18:25:00", 1500, Event="BREAK",
               Event_type="aux", Billable="FALSE", Payable="FALSE"),
    ])
    emp = employees(spark, [("E1", "Care", "Orion", "C1", "Harbor", "agent")])
    base = f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    first = daily_job(spark, ev, emp, f"{base}/n1", "2024-01-16 00:05:00")
    second = daily_job(spark, first, emp, f"{base}/n2", "2024-01-17 00:05:00", take_snapshot=False)
    return ev, emp, first, second


LEDGER = ("std_hours_duration", "graveyard_duration", "std_bill_dur", "grav_bill_duration",
          "std_payroll_dur", "grav_payroll_dur")


def test_first_night(two_nights):
    _, _, first, _ = two_nights
    rows = by_id(first, "Event_Duration", "Adjustment", "std_hours_duration", "UpdatedAt")
    assert rows[1][:3] == (28799, -300, None)
    assert rows[2][:3] == (1500, -300, None)
    assert rows[3][0] is None and rows[3][3] is None


def test_second_night(two_nights):
    _, _, _, second = two_nights
    rows = by_id(second, "Event_Duration", *LEDGER)
    assert rows[1] == (28799, 21600, 7199, 21300, 7199, 21300, 7199)
    assert rows[2] == (1500, 1500, 0, -1200, 0, -1200, 0)
    assert rows[3] == (86398, 57600, 28798, 57600, 28798, 57600, 28798)
    assert rows[4][0] is None and sorted(rows) == [1, 2, 3, 4]


def test_backfill_resumes_after_a_stop(spark, two_nights):
    ev, emp, _, second = two_nights
    base = f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    backfill_job(spark, ev, emp, f"{base}/stopped", "2024-01-16", "2024-01-16")
    resumed = backfill_job(spark, ev, emp, f"{base}/stopped", "2024-01-16", "2024-01-17")
    unbroken = backfill_job(spark, ev, emp, f"{base}/unbroken", "2024-01-16", "2024-01-17")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, unbroken.collect()))
    assert sorted(map(tuple, unbroken.collect())) == sorted(map(tuple, second.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calculator_is_a_projection(spark, two_nights):
    ev = two_nights[0]
    plan = _plan(durations.calculate_durations(ev, AS_OF))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_interval_queries_never_pair_rows(spark, two_nights):
    ev = two_nights[0]
    for df in (intervals.overlapping_events(ev), intervals.merge_work_intervals(ev)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
        assert "EvalPython" not in plan


def _table_inputs(spark, folder):
    from shiftwise.plans import tables
    return tables.events(spark, folder), tables.employee_master(spark, folder)


def test_adjustment_looks_up_only_the_days_rows(spark, two_nights):
    ev = two_nights[0]
    plan = _plan(breaks.adjust_excess_breaks(ev, AS_OF))
    assert plan.count("Join") == 1 and "Union" in plan
    assert "Join" not in _plan(breaks.adjust_breaks_per_record(ev, AS_OF))


def test_file_count_does_not_depend_on_the_join(spark, sf001):
    ev, emp = _table_inputs(spark, sf001)
    files, bound = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in (bound, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        base = f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
        daily_job(spark, ev, emp, base, "2025-04-16 00:05:00")
        files.append(len(find_paths(spark, f"{base}/events/*/part-*")))
        reports = find_paths(spark, f"{base}/*_report/_SUCCESS")
        tables = find_paths(spark, f"{base}/*/start_date=2025-04-01")
        assert len(reports) == 3 and len(tables) == 2
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    assert files[1] <= 1.5 * files[0]


def test_backfill_ignores_a_half_written_day(spark, two_nights):
    ev, emp, _, second = two_nights
    base = f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    backfill_job(spark, ev, emp, base, "2024-01-16", "2024-01-16")
    # Made up for the test: an attempt that stopped while it wrote its table.
    ev.limit(1).write.parquet(f"{base}/day=2024-01-17/attempt-0/snapshot")
    ev.limit(1).write.parquet(f"{base}/day=2024-01-17/attempt-0/events/_temporary/0")
    changed = emp.withColumn("Team", F.lit("Changed since"))
    resumed = backfill_job(spark, ev.limit(0), changed, base, "2024-01-16", "2024-01-17")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, second.collect()))


def test_backfill_writes_only_the_dates_a_day_changes(spark):
    old = closed(1, "E1", "2024-01-02 09:00:00", "2024-01-02 10:00:00", 3600)
    ev = events(spark, [old, closed(2, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600)])
    emp = employees(spark, [("E1", "Care", "Orion", "C1", "Harbor", "agent")])
    base = f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    got = backfill_job(spark, ev, emp, base, "2024-01-16", "2024-01-17")
    assert sorted(r.rec_id for r in got.collect()) == [1, 2]
    assert find_paths(spark, f"{base}/day=*/attempt-*/events/start_date=2024-01-15")
    assert not find_paths(spark, f"{base}/day=*/attempt-*/events/start_date=2024-01-02")
