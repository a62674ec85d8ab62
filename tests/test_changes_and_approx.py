"""Change-log merge properties and the error bounds of approximate queries."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shiftwise.operators import changes
from shiftwise.plans import analytics
from shiftwise.sources.events import dedupe_changes, read_changes, read_events, table_path


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_merge_is_idempotent_and_order_free(spark, folder):
    ev = read_events(spark, table_path(folder, "clock_events")).dropDuplicates(["rec_id"])
    ch = dedupe_changes(read_changes(spark, table_path(folder, "clock_event_changes")))
    once = changes.apply_event_changes(ev, ch)
    twice = changes.apply_event_changes(once, ch)
    shuffled = changes.apply_event_changes(ev, ch.orderBy("ingested_at").repartition(3))
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    assert a == sorted(map(tuple, shuffled.collect()))


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ev AS SELECT DISTINCT * FROM read_parquet('{folder}/clock_events.parquet')")
    return con


def test_headcount_within_five_percent(spark, folder):
    got = {r["work_date"]: r["headcount"] for r in analytics.approx_daily_headcount(spark, folder).collect()}
    exact = dict(_con(folder).execute(
        "SELECT CAST(CreatedAt AS DATE), count(DISTINCT upper(emp_id)) FROM ev "
        "WHERE emp_id IS NOT NULL AND CreatedAt IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r["Site_Location"]: r for r in analytics.approx_shift_length_quantiles(spark, folder).collect()}
    con = _con(folder)
    rows = con.execute(
        "SELECT Site_Location, Event_Duration FROM ev WHERE upper(Event_type) = 'SHIFT' "
        "AND UpdatedAt IS NOT NULL AND Event_Duration IS NOT NULL").fetchall()
    by_site = {}
    for site, d in rows:
        by_site.setdefault(site, []).append(d)
    assert set(got) == set(by_site)
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        assert got[site]["n_shifts"] == n
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            rank = max(1, math.ceil(q * n))
            lo = values[max(0, math.floor(rank - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(rank + 0.01 * n) - 1)]
            assert lo <= got[site][col] <= hi


def test_top_break_takers(spark, folder):
    got = [(r["emp_id"], r["break_s"]) for r in analytics.approx_top_break_takers(spark, folder).collect()]
    exact = _con(folder).execute(
        "SELECT min(emp_id) AS e, CAST(sum(CASE WHEN upper(Event) = 'BREAK' THEN coalesce(Event_Duration, 0) "
        "ELSE 0 END) AS BIGINT) AS b FROM ev WHERE emp_id IS NOT NULL GROUP BY upper(emp_id) "
        "ORDER BY b DESC, e ASC LIMIT 20").fetchall()
    assert sorted(got) == sorted(exact)
