"""Break tiers, adjustment targets and the legacy and draft variants."""

from __future__ import annotations

import pytest

from shiftwise.operators import breaks
from tests.events import by_id, closed, events

DAY = "2024-01-15"

# (case, shift seconds, break seconds, tier, adjustment); None: no row.
TIER_CASES = [
    ("B1", 39600, 2100, 1, -300),
    ("B2", 39600, 1800, None, None),
    ("B3", 36001, 1801, 1, -1),
    ("B4", 36000, 5000, None, None),
    ("B5", 35999, 1201, 2, -1),
    ("B6", 28800, 1500, 2, -300),
    ("B7", 21601, 1200, None, None),
    ("B8", 21600, 5000, None, None),
    ("B9", 21599, 601, 3, -1),
    ("B10", 14400, 600, None, None),
    ("B11", 0, 900, 3, -300),
]


@pytest.fixture(scope="module")
def tier_table(spark):
    rows, rid = [], 0
    for case, shift_s, break_s, _, _ in TIER_CASES:
        if shift_s:
            rid += 1
            rows.append(closed(rid, case, f"{DAY} 00:00:00", f"{DAY} 12:00:00", shift_s,
                               Event_type="shift", Event="shift"))
        rid += 1
        rows.append(closed(rid, case, f"{DAY} 12:00:00", f"{DAY} 13:00:00", break_s,
                           Event_type="aux", Event="BREAK"))
    return events(spark, rows)


def test_tiers_and_strict_bounds(tier_table):
    got = {r["emp_id"]: (r["tier"], r["adjustment_s"])
           for r in breaks.excess_breaks(tier_table, DAY, DAY).collect()}
    want = {case: (tier, adj) for case, _, _, tier, adj in TIER_CASES if tier is not None}
    assert got == want


def test_tier_counts_match_the_flagged_days(tier_table):
    counts = {(r["tier"]): (r["n_employees"], r["deduct_s"])
              for r in breaks.break_tier_daily_counts(tier_table, DAY, DAY).collect()}
    assert counts == {1: (2, -301), 2: (2, -301), 3: (2, -301)}


@pytest.fixture(scope="module")
def target_table(spark):
    y = "2024-01-15"
    return events(spark, [
        closed(1, "E1", f"{y} 13:00:00", f"{y} 17:00:00", 14400, Event_type="shift", Event="shift"),
        closed(2, "E1", f"{y} 17:00:00", f"{y} 17:15:00", 900, Event_type="aux", Event="BREAK"),
        closed(3, "E1", f"{y} 06:00:00", f"{y} 10:00:00", 14400, Event_type="shift", Event="shift"),
        closed(4, "E1", f"{y} 10:00:00", f"{y} 10:10:00", 600, Event_type="aux", Event="break"),
        closed(5, "E1", f"{y} 11:00:00", f"{y} 11:30:00", 1800, Event_type="aux", Event="LUNCH"),
        closed(6, "E2", f"{y} 12:00:00", f"{y} 12:15:00", 900, Event_type="aux", Event="BREAK",
               Adjustment=-100),
    ])


AS_OF = "2024-01-16 00:05:00"


def test_live_adjustment_targets_latest_shift_and_break(target_table):
    out = by_id(breaks.adjust_excess_breaks(target_table, AS_OF), "Adjustment", "Comment", "Adjuster", "Adj_Type")
    assert {k: v[0] for k, v in out.items()} == {1: None, 2: None, 3: -300, 4: -300, 5: None, 6: -300}
    assert out[3][1:] == ("Excess Break", "Auto-Adjuster", 0)
    assert out[6][1:] == ("Excess Break", "Auto-Adjuster", 0)


def test_live_adjustment_is_idempotent(target_table):
    once = breaks.adjust_excess_breaks(target_table, AS_OF)
    twice = breaks.adjust_excess_breaks(once, AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_adjustment_report_names_missing_shift(target_table):
    rows = {(r["emp_id"], r["target"]): (r["rec_id"], r["amount"], r["missing_shift"], r["employees_flagged"])
            for r in breaks.adjustment_report(target_table, "2024-01-15", "2024-01-15").collect()}
    assert rows == {
        ("E1", "shift"): (3, -300, False, 2),
        ("E1", "break"): (4, -300, False, 2),
        ("E2", "break"): (6, -300, True, 2),
    }


def test_lookback_targets_lowest_break_and_latest_named_shift(target_table):
    out = by_id(breaks.adjust_breaks_lookback(target_table, AS_OF), "Adjustment")
    assert {k: v[0] for k, v in out.items()} == {1: None, 2: -900, 3: -900, 4: None, 5: None, 6: -300}


def test_per_record_adjustment_nets_existing_adjustment(target_table):
    once = breaks.adjust_breaks_per_record(target_table, AS_OF)
    assert {k: v[0] for k, v in by_id(once, "Adjustment").items()} == {
        1: None, 2: -300, 3: None, 4: None, 5: None, 6: -200}
    # A second run nets the adjustment it wrote: row 6 returns to -100.
    twice = breaks.adjust_breaks_per_record(once, AS_OF)
    assert by_id(twice, "Adjustment")[6] == (-100,)


def test_out_of_scope_rows_are_unchanged(target_table, spark):
    extra = events(spark, [closed(7, "E3", "2024-01-10 09:00:00", "2024-01-10 09:30:00", 1800,
                                  Event_type="aux", Event="BREAK", Comment="kept")])
    table = target_table.unionByName(extra)
    out = breaks.adjust_excess_breaks(table, AS_OF)
    assert out.count() == table.count()
    assert by_id(out, "Adjustment", "Comment")[7] == (None, "kept")
