"""Sources and sinks: Parquet folders and relational databases."""

from shiftwise.sources.events import (
    SchemaMismatch,
    dedupe_changes,
    dedupe_events,
    dedupe_full_rows,
    load_events,
    read_changes,
    read_employees,
    read_events,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "dedupe_changes",
    "dedupe_events",
    "dedupe_full_rows",
    "load_events",
    "read_changes",
    "read_employees",
    "read_events",
    "table_path",
]
