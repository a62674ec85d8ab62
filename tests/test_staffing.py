"""Forecasts against what happened, rolling head counts against exact ones."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shiftwise.operators import staffing
from shiftwise.plans import analytics, tables
from tests.events import closed, events

DAY = dt.datetime(2025, 4, 14)
WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_repeating_the_last_week(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")

    def figures(ev):
        return {(r.Site_Location, r.hour_start): r.n_employees for r in staffing.hourly_staffing(ev).collect()}

    ev = tables.events(spark, folder, columns=tables.INTERVAL_COLUMNS)
    happened, known = figures(ev), figures(ev.filter(F.col("UpdatedAt") < F.lit(DAY)))
    rows = analytics.forecast_staffing(spark, folder).collect()
    sites = {site for site, _ in known if site is not None}
    assert {(r.Site_Location, r.hour_start) for r in rows} == {
        (site, DAY + dt.timedelta(hours=h)) for site in sites for h in range(168)}
    assert len(rows) == 168 * len(sites) and all(r.forecast >= 0 for r in rows)
    keys = {(r.Site_Location, r.hour_start): r.forecast for r in rows}
    missed = sum(abs(f - happened.get(k, 0)) for k, f in keys.items())
    repeated = sum(abs(known.get((s, h - WEEK), 0) - happened.get((s, h), 0)) for s, h in keys)
    assert missed <= repeated


def test_forecast_averages_the_weeks_a_site_has_been_open(spark):
    def shift(rec_id, emp, day, site):
        return closed(rec_id, emp, f"{day} 08:00:00", f"{day} 09:00:00", 3600, Event_type="shift", Site_Location=site)

    rows = [
        shift(1, "a", "2025-04-07", "new"), shift(2, "b", "2025-04-07", "new"), shift(2, "b", "2025-04-07", "new"),
        shift(3, "a", "2025-03-31", "old"), shift(4, "a", "2025-04-07", "old"), shift(5, "c", "2025-03-03", "old"),
        shift(6, "c", "2025-01-06", "closed"), shift(7, "c", "2025-04-07", None),
        shift(8, "z", "2025-04-14", "new"), shift(9, "z", "2025-04-14", "later"),  # not known yet
    ]
    found = {(r.Site_Location, r.hour_start): r.forecast
             for r in staffing.forecast_staffing(events(spark, rows), "2025-04-14").collect()}
    assert len(found) == 3 * 168
    assert {k: v for k, v in found.items() if v} == {
        ("new", dt.datetime(2025, 4, 14, 8)): 2.0, ("old", dt.datetime(2025, 4, 14, 8)): 0.5}
    assert staffing.forecast_staffing(events(spark, []), "2025-04-14").count() == 0


def test_rolling_headcount_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.work_date: r.headcount for r in analytics.rolling_headcount(spark, folder).collect()}
    exact = dict(duckdb.execute(f"""
        WITH days AS (SELECT DISTINCT CAST(CreatedAt AS DATE) AS day, upper(emp_id) AS emp
                      FROM read_parquet('{folder}/clock_events.parquet')
                      WHERE CreatedAt IS NOT NULL AND emp_id IS NOT NULL)
        SELECT CAST(until AS DATE), count(DISTINCT emp)
        FROM (SELECT emp, unnest(generate_series(day, day + INTERVAL 27 DAY, INTERVAL 1 DAY)) AS until FROM days)
        WHERE until <= (SELECT max(day) FROM days) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
