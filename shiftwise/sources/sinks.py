"""Writing tables.

Events tables are written partitioned by start date, which never changes
once an event exists.  Rows are range-partitioned on (start_date, rec_id)
first, so each task writes one or two dates and a very large date is still
split across tasks: the file count follows the task count, not tasks x dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shiftwise.session import find_paths

START_DATE = "start_date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without one
PARTITIONED_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(START_DATE, T.DateType(), True)]
)


def save_events(ev: DataFrame, path: str, extra: list[str] | None = None, clustered: bool = True) -> None:
    """Write an events table partitioned by start date (fails if ``path`` exists).

    With ``clustered`` the rows are first range-partitioned on
    (start_date, rec_id).  Pass ``clustered=False`` when ``ev`` comes from a
    table written by this function through row-wise steps only: its tasks
    already hold few start dates each, so a sort inside each task suffices
    and the write needs no shuffle.
    """
    cols = EVENT_COLUMNS + (extra or [])
    out = ev.select(*cols)
    if START_DATE not in out.columns:
        out = out.withColumn(START_DATE, F.to_date("CreatedAt"))
    if clustered:
        out = out.repartitionByRange(START_DATE, "rec_id")
    else:
        out = out.sortWithinPartitions(START_DATE)
    out.write.mode("errorifexists").partitionBy(START_DATE).parquet(path)


def read_saved_events(spark: SparkSession, path: str, keep_start_date: bool = False) -> DataFrame:
    """Read a table written by ``save_events`` with the fixed schema."""
    df = spark.read.schema(PARTITIONED_EVENT_SCHEMA).parquet(path)
    return df.select(*(EVENT_COLUMNS + ([START_DATE] if keep_start_date else [])))


def event_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders of a table written by ``save_events``, by their start date."""
    return {found.rpartition("=")[2]: found for found in find_paths(spark, f"{path}/{START_DATE}=*")}


def read_event_partitions(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read start dates, of one or several tables, as one events table."""
    if not folders:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(*folders)


def save_table(df: DataFrame, path: str) -> None:
    """Write a small result table (a report or a list) as Parquet."""
    df.write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a table written by ``save_table``, optionally with ``like``'s schema."""
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(path)
