"""Comparison helpers: Spark results against DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
from importlib import resources

import duckdb

TABLES = ("clock_events", "employee_master", "clock_event_changes", "adjustment_changes")


def reference_sql(name: str) -> str:
    return resources.files("shiftwise.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, name: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_duck = [r for r in b if r not in sa][:5]
    raise AssertionError(
        f"{name}: {len(a)} Spark rows vs {len(b)} reference rows\n"
        f"only in Spark: {only_spark}\nonly in reference: {only_duck}"
    )
