"""Standard/graveyard splits, ledgers and the calculator's row selection."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.operators import durations
from tests.events import by_id, closed, events

D0, D1 = "2024-01-15", "2024-01-16"

# (case, start, end, duration, live (std, grv), legacy (std, grv))
SPLIT_CASES = [
    ("S1", f"{D0} 09:00:00", f"{D0} 17:00:00", 28800, (28800, 0), (28800, 0)),
    ("S2", f"{D0} 18:00:00", f"{D0} 23:00:00", 18000, (14400, 3600), (14400, 3600)),
    ("S3", f"{D0} 04:00:00", f"{D0} 12:00:00", 28800, (21600, 7200), (21600, 0)),
    ("S4", f"{D0} 00:00:01", f"{D0} 05:00:00", 17999, (0, 17999), (0, 17999)),
    ("S5", f"{D0} 20:00:00", f"{D1} 02:00:00", 21600, (7200, 14400), (0, 14400)),
    ("S6", f"{D0} 23:00:00", f"{D1} 07:00:00", 28800, (0, 28800), (0, 0)),
    ("S7", f"{D0} 21:00:00", f"{D1} 07:00:00", 36000, (3600, 32400), (36000, 28800)),
    ("S8", f"{D0} 09:00:00", f"{D0} 10:00:00", 3601, (3601, 0), (3600, 0)),
    ("S9", f"{D0} 09:00:00", f"{D0} 10:00:00", 3599, (3600, -1), (3600, 0)),
    ("S10", f"{D0} 23:00:00", f"{D0} 23:00:01", 1, (0, 1), (0, 1)),
    ("S11", f"{D0} 22:00:00", f"{D0} 22:00:01", 1, (1, 0), (0, 1)),
    ("S12", f"{D0} 06:00:00", f"{D0} 20:00:00", 50400, (50400, 0), (50400, 0)),
    ("S13", f"{D0} 06:00:00", f"{D0} 20:00:01", 50401, (50401, 0), (0, 0)),
    ("S14", f"{D1} 00:00:01", f"{D0} 23:59:59", -2, (0, -2), (0, 0)),
    ("S15", f"{D0} 09:00:00", f"{D0} 10:00:00", None, (0, None), (3600, 0)),
    ("S16", f"{D0} 05:00:00", f"{D0} 23:00:00", 64800, (57600, 7200), (0, 0)),
]


def _split_table(spark):
    return events(spark, [closed(i + 1, "E1", s, e, d) for i, (_, s, e, d, _, _) in enumerate(SPLIT_CASES)])


def test_live_split(spark):
    got = by_id(durations.split_durations(_split_table(spark)), "std_s", "grave_s")
    assert got == {i + 1: case[4] for i, case in enumerate(SPLIT_CASES)}


def test_legacy_split(spark):
    got = by_id(durations.split_durations_legacy(_split_table(spark)), "std_s", "grave_s")
    assert got == {i + 1: case[5] for i, case in enumerate(SPLIT_CASES)}


# (case, start, end, duration, adjustment, type, billable, payable, live ledgers, legacy ledgers)
LEDGER_CASES = [
    ("L1", f"{D0} 18:00:00", f"{D0} 23:00:00", 18000, None, None, "TRUE", "TRUE",
     (14400, 3600, 14400, 3600), (14400, 3600, 14400, 3600)),
    ("L2", f"{D0} 18:00:00", f"{D0} 23:00:00", 18000, -300, 0, "true", "FALSE",
     (14100, 3600, -14100, -3600), (14100, 3600, -14100, -3600)),
    ("L3", f"{D0} 18:00:00", f"{D0} 23:00:00", 18000, -300, 1, "TRUE", "TRUE",
     (14400, 3300, 14400, 3300), (14400, 3300, 14400, 3300)),
    ("L4", f"{D0} 23:00:00", f"{D1} 04:00:00", 18000, -300, 0, "TRUE", "FALSE",
     (300, 18000, -300, -18000), (-300, 18000, -300, -18000)),
    ("L5", f"{D0} 09:00:00", f"{D0} 09:03:20", 200, -300, 0, "TRUE", "FALSE",
     (-100, 0, 100, 0), (-100, 0, 100, 0)),
    ("L6", f"{D0} 09:00:00", f"{D0} 10:00:00", 3600, None, None, "N", "TRUE",
     (-3600, 0, 3600, 0), (3600, 0, 3600, 0)),
    ("L7", f"{D0} 09:00:00", f"{D0} 10:00:00", 3600, None, None, None, "TRUE",
     (None, None, None, None), (3600, 0, 3600, 0)),
    ("L8", f"{D0} 09:00:00", f"{D0} 10:00:00", 3600, None, None, "TRUE", None,
     (3600, 0, None, None), (3600, 0, 3600, 0)),
    ("L9", f"{D0} 21:00:00", f"{D0} 22:10:00", 4200, None, 0, "TRUE", "TRUE",
     (None, None, None, None), (None, 600, None, 600)),
    ("L10", f"{D0} 09:00:00", f"{D0} 10:00:00", 3600, -300, 2, "TRUE", "TRUE",
     (3600, 0, 3600, 0), (3600, 0, 3600, 0)),
]
LEDGERS = ("std_bill_dur", "grav_bill_duration", "std_payroll_dur", "grav_payroll_dur")


def _ledger_table(spark):
    return events(spark, [
        closed(i + 1, "E1", s, e, d, Adjustment=a, Adj_Type=t, Billable=b, Payable=p)
        for i, (_, s, e, d, a, t, b, p, _, _) in enumerate(LEDGER_CASES)
    ])


def test_live_ledgers(spark):
    got = by_id(durations.billing_payroll(_ledger_table(spark)), *LEDGERS)
    assert got == {i + 1: case[8] for i, case in enumerate(LEDGER_CASES)}


def test_legacy_ledgers(spark):
    got = by_id(durations.billing_payroll_legacy(_ledger_table(spark)), *LEDGERS)
    assert got == {i + 1: case[9] for i, case in enumerate(LEDGER_CASES)}


def test_calculation_report_names_first_missing_input(spark):
    start, end = "2024-01-15 09:00:00", "2024-01-15 10:00:00"
    table = events(spark, [
        closed(1, "E1", start, end, None, Billable="TRUE", Payable="TRUE"),
        closed(2, "E1", start, end, 3600, Adj_Type=1, Billable="TRUE", Payable="TRUE"),
        closed(3, "E1", start, end, 3600, Payable="TRUE"),
        closed(4, "E1", start, end, 3600, Billable="TRUE"),
        closed(5, "E1", start, end, 3600, Billable="TRUE", Payable="TRUE"),
    ])
    got = {r["rec_id"]: r["status"] for r in durations.calculation_report(table, "2024-01-16 12:00:00").collect()}
    assert got == {1: "null_duration", 2: "null_adjustment", 3: "null_billable", 4: "null_payable", 5: "ok"}


# (case, start, closed, buckets, live, legacy) at as_of 2024-01-17 00:05:00
PENDING_CASES = [
    ("P1", "2024-01-15 00:04:59", True, (None, None), False, True),
    ("P2", "2024-01-15 00:05:00", True, (None, None), True, True),
    ("P3", "2024-01-16 00:05:00", True, (None, None), False, True),
    ("P4", "2024-01-15 12:00:00", False, (None, None), False, True),
    ("P5", "2024-01-15 12:00:00", True, (100, None), True, False),
    ("P6", "2024-01-15 12:00:00", True, (100, 0), False, False),
    ("P7", "2024-01-14 23:59:59", True, (None, None), False, False),
]


def test_pending_windows(spark):
    rows = []
    for i, (_, start, is_closed, (std, grv), _, _) in enumerate(PENDING_CASES):
        row = {"rec_id": i + 1, "emp_id": "E1", "CreatedAt": dt.datetime.fromisoformat(start),
               "std_hours_duration": std, "graveyard_duration": grv}
        if is_closed:
            row["UpdatedAt"] = dt.datetime.fromisoformat(start) + dt.timedelta(hours=1)
        rows.append(row)
    table = events(spark, rows)
    as_of = "2024-01-17 00:05:00"
    live = {r["rec_id"] for r in durations.pending_events(table, as_of).collect()}
    legacy = {r["rec_id"] for r in durations.pending_events_legacy(table, as_of).collect()}
    assert live == {i + 1 for i, c in enumerate(PENDING_CASES) if c[4]}
    assert legacy == {i + 1 for i, c in enumerate(PENDING_CASES) if c[5]}


def test_calculator_changes_only_pending_rows(spark):
    table = events(spark, [
        closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Billable="TRUE", Payable="TRUE"),
        closed(2, "E1", "2024-01-13 09:00:00", "2024-01-13 10:00:00", 3600, Billable="TRUE", Payable="TRUE"),
    ])
    out = by_id(durations.calculate_durations(table, "2024-01-16 12:00:00"),
                "std_hours_duration", "graveyard_duration", "std_bill_dur")
    assert out == {1: (3600, 0, 3600), 2: (None, None, None)}


@settings(max_examples=40, deadline=None)
@given(
    start=st.integers(min_value=0, max_value=3 * 86400),
    length=st.integers(min_value=-7200, max_value=2 * 86400),
    skew=st.integers(min_value=-3, max_value=3),
)
def test_live_buckets_add_up_to_the_duration(spark, start, length, skew):
    base = dt.datetime(2024, 1, 15)
    c = base + dt.timedelta(seconds=start)
    u = c + dt.timedelta(seconds=length)
    table = events(spark, [{"rec_id": 1, "emp_id": "E1", "CreatedAt": c, "UpdatedAt": u,
                            "Event_Duration": length + skew}])
    (std, grv), = by_id(durations.split_durations(table), "std_s", "grave_s").values()
    assert std + grv == length + skew
