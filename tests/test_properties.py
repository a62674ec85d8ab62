"""Whole-table properties of the nightly operators on the event tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from shiftwise.__main__ import _job
from shiftwise.operators import breaks, durations
from shiftwise.plans import tables
from shiftwise.session import work_dir

AS_OF = "2025-04-16 00:05:00"


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return tables.events(spark, sf001, full_rows=True).checkpoint(), tables.employee_master(spark, sf001)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_adjustment_and_calculation_are_idempotent(inputs):
    ev, _ = inputs
    adjusted = breaks.adjust_excess_breaks(ev, AS_OF).checkpoint()
    assert _rows(breaks.adjust_excess_breaks(adjusted, AS_OF)) == _rows(adjusted)
    calculated = durations.calculate_durations(ev, AS_OF).checkpoint()
    assert _rows(durations.calculate_durations(calculated, AS_OF)) == _rows(calculated)


def test_updates_keep_the_row_count_and_leave_other_rows_alone(inputs):
    ev, _ = inputs
    out = breaks.adjust_excess_breaks(ev, AS_OF)
    assert out.count() == ev.count()
    changed = out.exceptAll(ev)
    assert changed.filter(F.col("Adjuster") != "Auto-Adjuster").count() == 0


def test_command_line_job_lookup_and_output(spark, sf001, monkeypatch):
    assert _job("excess_breaks") is tables.excess_breaks
    out = f"{work_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    monkeypatch.setattr("sys.argv", ["shiftwise", "daily_totals", sf001, "--first-day", "2025-04-01",
                                     "--last-day", "2025-04-02", "--out", out])
    from shiftwise.__main__ import main
    main()
    assert spark.read.parquet(out).count() == tables.daily_totals(spark, sf001, "2025-04-01", "2025-04-02").count()


def test_row_filters_reach_the_scan(spark, sf001):
    plan = tables.excess_breaks(spark, sf001, "2025-04-01", "2025-04-02")._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "UpdatedAt" in scan[0].split("PushedFilters:")[1]
    # Only the columns the break totals read are scanned.
    assert "Comment" not in scan[0]
