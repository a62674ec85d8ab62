"""Builders of small events and employee tables for rule tests."""

from __future__ import annotations

import datetime as dt

from shiftwise.schema import EMPLOYEE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark, rows: list[dict]):
    """An events DataFrame; columns a row leaves out are NULL."""
    full = [tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def employees(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def closed(rec_id, emp, start, end, duration, **extra) -> dict:
    row = {"rec_id": rec_id, "emp_id": emp, "CreatedAt": ts(start), "UpdatedAt": ts(end),
           "Event_start_time": ts(start), "Event_end_time": ts(end), "Event_Duration": duration}
    row.update(extra)
    return row


def by_id(df, *cols):
    return {r["rec_id"]: tuple(r[c] for c in cols) for r in df.collect()}
