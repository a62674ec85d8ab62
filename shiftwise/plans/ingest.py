"""Ingestion of the raw exports into checked tables.

``ingest_clock_events`` checks the export's schema before writing anything,
drops repeated rows, sets rows without a start time aside in a quarantine
table and writes the rest partitioned by start date.
``ingest_employee_master`` writes the employee dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.employees import employee_dimension
from shiftwise.session import new_run_dir
from shiftwise.sources.events import clustered_events, dedupe_full_rows, read_employees, read_events, table_path
from shiftwise.sources.sinks import read_saved_events, read_table, save_events, save_table

EMPLOYEE_DIMENSION_COLUMNS = ["EmpID", "LOB", "Team", "Campaign", "Location", "Role", "n_rows"]


def ingest_events_file(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Load one events export into ``out_dir/events`` (partitioned by
    start_date) and ``out_dir/quarantine``; return the loaded table.

    ``read_events`` raises ``SchemaMismatch`` for a missing column or a
    column of another type, before any output exists.
    """
    ev = read_events(spark, source)
    no_start = F.col("CreatedAt").isNull()
    save_table(
        dedupe_full_rows(ev.filter(no_start)).withColumn("reason", F.lit("null_start")), f"{out_dir}/quarantine"
    )
    save_events(clustered_events(ev.filter(~no_start)), f"{out_dir}/events", clustered=False)
    return read_saved_events(spark, f"{out_dir}/events", keep_start_date=True)


def ingest_employee_file(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write the employee dimension (one row per id, case ignored) to
    ``out_dir/employees`` and return it."""
    dim = employee_dimension(read_employees(spark, source)).select(*EMPLOYEE_DIMENSION_COLUMNS)
    save_table(dim, f"{out_dir}/employees")
    return read_table(spark, f"{out_dir}/employees", like=dim)


def ingest_clock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_events_file(spark, table_path(data_dir, "clock_events"),
                              new_run_dir(spark, "ingest_clock_events"))


def ingest_employee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_employee_file(spark, table_path(data_dir, "employee_master"),
                                new_run_dir(spark, "ingest_employee_master"))
