"""Rules that regular data rarely exercises, on small rows with hand-derived answers."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from shiftwise.operators import changes, durations, intervals, payroll, selection
from shiftwise.plans import nightly
from shiftwise.plans.changes import event_change_audit
from shiftwise.schema import CHANGE_SCHEMA, EVENT_SCHEMA
from shiftwise.session import work_dir
from shiftwise.sources.sinks import read_saved_events
from shiftwise.streaming import jobs
from tests.events import by_id, closed, employees, events, ts


def _folder(spark) -> str:
    return f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"


def _changes(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in CHANGE_SCHEMA.names) for r in rows], CHANGE_SCHEMA)


def _change(change_id, op, rec_id, at="2024-01-15 09:00:00", lag=0.0, **image) -> dict:
    return {"change_id": change_id, "op": op, "rec_id": rec_id, "change_ts": ts(at),
            "ingested_at": ts(at) + dt.timedelta(seconds=lag), **image}


def test_lag_is_compared_exactly_and_reported_in_whole_seconds(spark):
    ch = _changes(spark, [_change(i, "insert", i, lag=lag) for i, lag in enumerate([3600, 3600.5, 3601])])
    assert {r.change_id: r.lag_s for r in changes.late_changes(ch).collect()} == {1: 3600, 2: 3601}


def test_legacy_buckets_of_a_row_without_a_start_are_unknown(spark):
    ev = events(spark, [
        {**closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600), "CreatedAt": None},
        closed(2, "E1", "2024-01-15 09:00:00", "2024-01-17 10:00:00", 3600),
        closed(3, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600),
    ])
    assert by_id(durations.split_durations_legacy(ev), "std_s", "grave_s") == {
        1: (None, None), 2: (0, 0), 3: (3600, 0)
    }
    assert set(by_id(durations.billing_payroll_legacy(ev.filter("rec_id = 1")), "std_bill_dur", "grav_bill_duration",
                     "std_payroll_dur", "grav_payroll_dur").values()) == {(None,) * 4}


def test_force_close_marker_is_a_parameter(spark):
    # Comments made up for the test.
    ev = events(spark, [closed(i, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Comment=c)
                        for i, c in enumerate(["closed by Machete", "Closed by HAMMER"])])
    assert [r.rec_id for r in selection.audit_force_closed(ev, "2024-01-15").collect()] == [0]
    assert [r.rec_id for r in selection.audit_force_closed(ev, "2024-01-15", "hammer").collect()] == [1]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_nightly_audit_shows_wall_clock_times(spark, zone):
    base = _folder(spark)
    # 02:30 on this day does not exist in New York.
    events(spark, [{"rec_id": 7, "emp_id": "E1", "CreatedAt": ts("2025-03-09 02:30:00"), "Event_type": "shift"}]
           ).write.parquet(f"{base}/clock_events.parquet")
    employees(spark, [("E1", "Care", None, "C1", "Harbor", "agent")]).write.parquet(f"{base}/employee_master.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        audit = event_change_audit(spark, base, "2025-03-10 00:05:00").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = {(r.rec_id, r.column_name): (r.change, r.old_value, r.new_value) for r in audit}
    end, start = "2025-03-09 23:59:59", "2025-03-10 00:00:01"
    assert got == {
        (7, "UpdatedAt"): ("update", None, end), (7, "Event_end_time"): ("update", None, end),
        (7, "Event_Duration"): ("update", None, "77399"),
    } | {(8, name): ("insert", None, value) for name, value in {
        "emp_id": "E1", "CreatedAt": start, "Event_start_time": start, "Event": "shift", "Event_type": "shift",
        "Comment": "shift splitter", "Billable": "TRUE", "Payable": "TRUE", "Scheduled_Duration": "510",
        "Lob": "Care", "Team": "NOT FOUND", "Campaign_Name": "C1", "Site_Location": "Harbor", "Role": "agent",
    }.items()}


def test_uncovered_seconds_equal_brute_force(spark):
    rng, base = random.Random(4), dt.datetime(2024, 1, 15)
    rows = []
    for i in range(150):
        start = rng.randrange(300)
        end = None if rng.random() < 0.02 else base + dt.timedelta(seconds=start + rng.randrange(-2, 40))
        rows.append({"rec_id": i * (-1) ** i, "emp_id": rng.choice(["E1", "e1", "E2", "E3", None]),
                     "Event_type": rng.choice(["Shift", "aux", None]), "CreatedAt": base + dt.timedelta(seconds=start),
                     "UpdatedAt": end})

    def seconds(r):
        end = 10_000 if r["UpdatedAt"] is None else (r["UpdatedAt"] - base).seconds if r["UpdatedAt"] >= base else 0
        return set(range((r["CreatedAt"] - base).seconds, end))

    is_shift = lambda r: (r["Event_type"] or "").upper() == "SHIFT"
    want = {}
    for a in rows:
        if a["emp_id"] and not is_shift(a) and a["UpdatedAt"]:
            left = seconds(a)
            for s in rows:
                if s["emp_id"] and is_shift(s) and s["emp_id"].upper() == a["emp_id"].upper():
                    left -= seconds(s)
            if left:
                want[a["rec_id"]] = len(left)
    found = intervals.activities_outside_shifts(events(spark, rows), bucket_seconds=60)
    assert {r.rec_id: r.uncovered_s for r in found.collect()} == want


def test_overlaps_with_negative_ids_and_many_rows_in_one_second(spark):
    rows = [closed(-i, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Event_type="shift") for i in range(300)]
    rows.append(closed(2**62 + 5, "E1", "2024-01-15 09:59:59", "2024-01-15 11:00:00", 3600, Event_type="shift"))
    found = by_id(intervals.overlapping_events(events(spark, rows)), "n_overlapping")
    assert found == {r["rec_id"]: (300,) for r in rows}


def test_restated_period(spark):
    base = _folder(spark)
    old = {"std_payroll_dur": 100, "grav_payroll_dur": None, "std_bill_dur": 7, "grav_bill_duration": 3}
    flags = {"Billable": "TRUE", "Payable": "TRUE"}
    events(spark, [
        closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 14:00:00", 18000, Event_type="shift", **flags, **old),
        closed(2, "e1", "2024-01-15 10:00:00", "2024-01-15 10:20:00", 1200, Event="Break", Billable="FALSE", Payable="FALSE"),
        closed(3, "E1", "2024-01-16 09:00:00", "2024-01-16 10:00:00", 3600, Event_type="shift", Payable="TRUE"),
        closed(4, "E1", "2024-01-17 09:00:00", "2024-01-17 10:00:00", 3600, Event_type="shift", **flags, **old),
    ]).write.parquet(f"{base}/clock_events.parquet")
    employees(spark, []).write.parquet(f"{base}/employee_master.parquet")
    report = nightly.restate_payroll_period(spark, base, "2024-01-15", "2024-01-16", out_dir=f"{base}/out")
    # Day one: a break of 1200 s with 600 s allowed takes 600 s off the shift and the break.
    # The third row lacks a flag, so its ledgers stay unknown.
    restated_s = (18000 - 600) - (1200 - 600)
    assert [tuple(r) for r in report.collect()] == [
        ("E1", 100, restated_s, restated_s - 100, 10, restated_s, restated_s - 10, 3, 1)
    ]
    table = read_saved_events(spark, f"{base}/out/events")
    rows = by_id(table, "Adjustment", "adj_time", "std_payroll_dur")
    assert rows[1] == (-600, ts("2024-01-16 00:05:00"), 17400) and rows[4] == (None, None, 100)
    again = payroll.restatement_report(table, "2024-01-15", "2024-01-16").first()
    assert (again.payroll_change_s, again.bill_change_s) == (0, 0)


def test_stream_continues_where_it_stopped(spark):
    base = _folder(spark)
    first = [_change(1, "insert", 1, Comment="a"), _change(2, "insert", 2, Comment="b"), _change(2, "insert", 2, Comment="b")]
    second = [_change(5, "delete", 2), _change(4, "update", 1, Comment="c"), _change(3, "update", 1, Comment="late")]
    for i, rows in enumerate((first, second)):
        _changes(spark, rows).write.parquet(f"{base}/landing/batch_{i}")
        current = jobs.stream_event_changes(spark, f"{base}/landing/batch_*", f"{base}/table", f"{base}/checkpoint")
        assert by_id(current, "Comment") == ({1: ("a",), 2: ("b",)}, {1: ("c",)})[i]
    assert current.columns == EVENT_SCHEMA.names
