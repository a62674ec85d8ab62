"""Interval operators against brute-force pairwise checks on random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shiftwise.operators import intervals
from tests.events import events

BASE = dt.datetime(2024, 1, 15)


def _random_rows(seed: int, unit: float = 1, n: int = 60):
    """Made-up events; ``unit`` is the number of seconds that times are multiples of."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = rng.randrange(0, 4000)
        length = rng.choice([0, 0, 1, rng.randrange(1, 300), rng.randrange(1, 1500), -5])
        emp = rng.choice(["E1", "e1", "E2", "E3"])
        rows.append({
            "rec_id": i + 1, "emp_id": emp,
            "CreatedAt": BASE + dt.timedelta(seconds=start * unit),
            "UpdatedAt": BASE + dt.timedelta(seconds=(start + length) * unit),
            "Event_type": rng.choice(["shift", "SHIFT", "aux"]), "Event": "shift",
            "Event_Duration": length,
        })
    # Touching rows and exact repeats of intervals.
    rows.append({**rows[0], "rec_id": 1000, "CreatedAt": rows[0]["UpdatedAt"],
                 "UpdatedAt": rows[0]["UpdatedAt"] + dt.timedelta(seconds=50 * unit)})
    rows.append({**rows[1], "rec_id": 1001})
    return rows


def _brute_overlaps(rows):
    shifts = [r for r in rows if r["Event_type"].upper() == "SHIFT" and r["UpdatedAt"] > r["CreatedAt"]]
    out = {}
    for a in shifts:
        n = sum(1 for b in shifts
                if b is not a and b["emp_id"].upper() == a["emp_id"].upper()
                and b["CreatedAt"] < a["UpdatedAt"] and a["CreatedAt"] < b["UpdatedAt"])
        if n:
            out[a["rec_id"]] = n
    return out


def _brute_periods(rows):
    by_emp = {}
    for r in rows:
        if r["UpdatedAt"] >= r["CreatedAt"]:
            by_emp.setdefault(r["emp_id"].upper(), []).append(r)
    out = set()
    for key, rs in by_emp.items():
        name = min(r["emp_id"] for r in rs)
        rs.sort(key=lambda r: (r["CreatedAt"], r["UpdatedAt"]))
        start, end, n = rs[0]["CreatedAt"], rs[0]["UpdatedAt"], 1
        for r in rs[1:]:
            if r["CreatedAt"] <= end:
                end, n = max(end, r["UpdatedAt"]), n + 1
            else:
                out.add((name, start, end, n))
                start, end, n = r["CreatedAt"], r["UpdatedAt"], 1
        out.add((name, start, end, n))
    return out


@pytest.mark.parametrize("seed, unit", [(1, 1), (2, 1), (3, 0.007)])
@pytest.mark.parametrize("bucket", [60, 3600])
def test_overlaps_match_brute_force(spark, seed, unit, bucket):
    rows = _random_rows(seed, unit)
    got = {r["rec_id"]: r["n_overlapping"]
           for r in intervals.overlapping_events(events(spark, rows), bucket).collect()}
    assert got == _brute_overlaps(rows)


@pytest.mark.parametrize("seed, unit", [(4, 1), (5, 1), (6, 0.007)])
@pytest.mark.parametrize("bucket", [60, 3600])
def test_merged_periods_match_brute_force(spark, seed, unit, bucket):
    rows = _random_rows(seed, unit)
    got = {(r["emp_id"], r["period_start"], r["period_end"], r["n_events"])
           for r in intervals.merge_work_intervals(events(spark, rows), bucket).collect()}
    assert got == _brute_periods(rows)


def test_hourly_staffing_counts_overlap_seconds(spark):
    rows = [
        {"rec_id": 1, "emp_id": "E1", "Event_type": "shift", "Site_Location": "S",
         "CreatedAt": BASE + dt.timedelta(minutes=30), "UpdatedAt": BASE + dt.timedelta(hours=2)},
        {"rec_id": 2, "emp_id": "e1", "Event_type": "shift", "Site_Location": "S",
         "CreatedAt": BASE + dt.timedelta(minutes=10), "UpdatedAt": BASE + dt.timedelta(minutes=20)},
        {"rec_id": 3, "emp_id": "E2", "Event_type": "Shift", "Site_Location": None,
         "CreatedAt": BASE + dt.timedelta(hours=1), "UpdatedAt": BASE + dt.timedelta(hours=1, seconds=1)},
    ]
    got = {(r["Site_Location"], r["hour_start"]): (r["n_employees"], r["shift_s"])
           for r in intervals.hourly_staffing(events(spark, rows)).collect()}
    assert got == {
        ("S", BASE): (1, 1800 + 600),
        ("S", BASE + dt.timedelta(hours=1)): (1, 3600),
        (None, BASE + dt.timedelta(hours=1)): (1, 1),
    }


def test_shift_outliers_use_the_lower_median(spark):
    durations = [100, 200, 300, 400, 1000, 1000]  # lower median: the 3rd smallest, 300
    rows = [{"rec_id": i + 1, "emp_id": "E1", "Event_type": "shift", "CreatedAt": BASE,
             "UpdatedAt": BASE + dt.timedelta(seconds=d), "Event_Duration": d}
            for i, d in enumerate(durations)]
    rows.append({"rec_id": 99, "emp_id": "E2", "Event_type": "shift", "CreatedAt": BASE,
                 "UpdatedAt": BASE + dt.timedelta(seconds=9), "Event_Duration": 9})
    got = {(r["rec_id"], r["median_s"]) for r in intervals.shift_length_outliers(events(spark, rows)).collect()}
    assert got == {(1, 300), (5, 300), (6, 300)}


def test_merging_periods_puts_only_starts_in_order(spark):
    rows = spark.range(50).selectExpr("string(id % 3) AS k", "id AS s", "id + 5 AS e")
    plan = intervals._periods(rows, 10)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan  # no marks for the ends
    assert plan.count("Exchange") <= 14


def test_marks_are_shuffled_once_for_windows_and_totals(spark):
    rows = [("E1", 5, 1), ("E1", 70, 2), ("E2", 6, 4), (None, 6, 4)]
    marks = spark.createDataFrame(rows, "k string, t bigint, v bigint").checkpoint()
    totals = intervals._prefix(marks, {"so_far": ("v", True, "sum")}, 60)
    assert sorted(map(tuple, totals.collect())) == [("E1", 5, 1), ("E1", 70, 3), ("E2", 6, 4)]
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.partition("== Initial Plan ==")[0]
