"""States asked about, and ledger totals kept current from run to run."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shiftwise.operators import changes
from shiftwise.plans import changes as plans
from shiftwise.schema import CHANGE_COLUMNS, CHANGE_SCHEMA
from shiftwise.session import find_paths, new_run_dir
from shiftwise.sources.sinks import save_table

BASE = dt.datetime(2024, 1, 15)


def test_state_as_of_equals_a_search_of_all_changes(spark):
    rng = random.Random(5)
    at = lambda: BASE + dt.timedelta(minutes=rng.randrange(0, 6000, 30))
    rows = [{"change_id": i, "rec_id": rng.choice([1, 1, 1, 2, 3]), "change_ts": at(), "ingested_at": BASE, "emp_id": str(i),
             "op": rng.choice(["insert", "update", "update", "delete"])} for i in range(80)]
    log = spark.createDataFrame([tuple(r.get(c) for c in CHANGE_COLUMNS) for r in rows + rows[:9]], CHANGE_SCHEMA)
    asked = {(rng.choice([1, 2, 3, 4]), at()) for _ in range(90)} | {(1, None), (None, BASE)}
    found = changes.state_as_of(spark.createDataFrame([*asked, *asked], "rec_id long, asked_at timestamp_ntz"), log).collect()
    want = {}
    for rec, time in asked:
        before = [r for r in rows if r["rec_id"] == rec and time is not None and r["change_ts"] <= time]
        last = max(before, key=lambda r: r["change_id"], default=None)
        state = "absent" if last is None else "deleted" if last["op"] == "delete" else "present"
        want[rec, time] = (state, last and last["change_id"], last["emp_id"] if state == "present" else None)
    assert len(found) == len(want) and {(r.rec_id, r.asked_at): (r.state, r.change_id, r.emp_id) for r in found} == want


def test_ledger_totals_go_on_where_they_stopped(spark, sf0001):
    at_once = sorted(map(tuple, plans.ledger_totals_from_changes(spark, sf0001).collect()))
    assert at_once
    out = new_run_dir(spark, "ledger-test")
    for day in ("2025-02-01", "2025-03-20", "2025-03-20", "2025-03-21", "2025-04-10"):
        plans.ledger_totals_from_changes(spark, sf0001, day, out)
    # A step that was stopped has no totals; it counts for nothing.
    save_table(spark.range(3), f"{out}/through=2025-04-20/step-000000000000/log")
    final = plans.ledger_totals_from_changes(spark, sf0001, out_dir=out)
    assert sorted(map(tuple, final.collect())) == at_once
    assert len(find_paths(spark, f"{out}/through=*/step-*/totals/_SUCCESS")) == 4
    sums = final.groupBy("emp_id", "work_date").agg(F.sum("payroll_change_s"), F.max_by("payroll_s", "batch_date")).collect()
    assert all(r[2] == r[3] for r in sums)


def test_ledger_totals_of_an_empty_log(spark, sf0001, tmp_path):
    plans.read_changes(spark, f"{sf0001}/clock_event_changes.parquet").limit(0).write.parquet(
        os.path.join(tmp_path, "clock_event_changes.parquet"))
    assert plans.ledger_totals_from_changes(spark, str(tmp_path)).count() == 0
