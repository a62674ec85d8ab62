"""Ingestion schema checks and the audit of changed values."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shiftwise.operators.changes import change_audit
from shiftwise.plans.ingest import ingest_events_file
from shiftwise.session import path_exists, work_dir
from shiftwise.sources.events import SchemaMismatch, clustered_events
from tests.events import closed, events


def _folder(spark):
    return f"{work_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_bad_export_fails_before_writing(spark, change):
    base = _folder(spark)
    ev = events(spark, [closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600)])
    bad = ev.drop("Comment") if change == "drop" else ev.withColumn("Event_Duration", F.col("Event_Duration").cast("int"))
    bad.write.parquet(f"{base}/export")
    with pytest.raises(SchemaMismatch):
        ingest_events_file(spark, f"{base}/export", f"{base}/out")
    assert not path_exists(spark, f"{base}/out")


def test_ingest_quarantines_rows_without_start(spark):
    base = _folder(spark)
    row = closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Comment="  kept as is ")
    ev = events(spark, [row, row, {"rec_id": 2, "emp_id": "E1"}])
    ev.write.parquet(f"{base}/export")
    loaded = ingest_events_file(spark, f"{base}/export", f"{base}/out")
    rows = loaded.collect()
    assert [(r["rec_id"], r["Comment"], r["start_date"]) for r in rows] == [(1, "  kept as is ", dt.date(2024, 1, 15))]
    quarantined = spark.read.parquet(f"{base}/out/quarantine").collect()
    assert [(r["rec_id"], r["reason"]) for r in quarantined] == [(2, "null_start")]


def test_copies_are_dropped_and_dates_gathered_in_one_shuffle(spark):
    row = closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600)
    ev = events(spark, [row, row, {**row, "rec_id": 2}])
    assert clustered_events(ev)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(r["rec_id"] for r in clustered_events(ev).collect()) == [1, 2]


def test_change_audit_lists_updates_and_inserts(spark):
    before = events(spark, [closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600)])
    after = events(spark, [
        closed(1, "E1", "2024-01-15 09:00:00", "2024-01-15 10:00:00", 3600, Adjustment=-300),
        {"rec_id": 2, "emp_id": "E1", "CreatedAt": dt.datetime(2024, 1, 16, 0, 0, 1)},
    ])
    got = {(r["rec_id"], r["column_name"]): (r["change"], r["old_value"], r["new_value"])
           for r in change_audit(before, after).collect()}
    assert got == {
        (1, "Adjustment"): ("update", None, "-300"),
        (2, "emp_id"): ("insert", None, "E1"),
        (2, "CreatedAt"): ("insert", None, "2024-01-16 00:00:01"),
    }
