"""Structured Streaming jobs over the change log and the events table.

Sources are folders of Parquet files read with the fixed schema; the engine
records which files each micro-batch took in its checkpoint, so a stopped
query restarts exactly after the last committed batch.  Sinks are
append-only versioned Parquet tables (see ``shiftwise.streaming.merge``): the
current result is the highest version per key.

* ``stream_event_changes`` keeps the latest image of every row of the shard
  (a delete keeps a tombstone, so a late, lower change cannot revive it).
* ``stream_calculate_durations`` and ``stream_open_events`` keep, per row,
  the result derived from its latest image.
* ``stream_daily_totals`` and ``stream_excess_breaks`` keep running shift
  and break totals per employee-day; repeated rows are dropped by the
  engine's de-duplication state, late rows update their day, and a day over
  its allowance leaves the list again when later rows move it to a tier
  with a larger allowance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import emp_key, is_break, is_shift
from shiftwise.functions.durations import CALCULATOR_OUTPUTS, live_steps, with_steps
from shiftwise.operators.breaks import with_tier
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schema import CHANGE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from shiftwise.streaming.merge import append_versions, current_versions, keep_latest

ROW_BUCKET = "rec_bucket"
# Ids of a range share one partition of a sink table, so reading the current
# state of recent rows touches few partitions.
DEFAULT_BUCKET_WIDTH = 1_000_000


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _run(stream, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str = "append",
         partitions: int | None = None) -> None:
    """Run a query until all available input is processed.

    Every micro-batch saves the state of every shuffle partition, changed or
    not.  ``partitions`` sets their number (default: the session's) when the
    checkpoint is new; an existing one keeps its own.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(on_batch).trigger(availableNow=True)
    conf, setting = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    conf.set(setting, str(partitions or usual))
    try:
        query = writer.start()  # takes its own copy of the session's settings
    finally:
        conf.set(setting, usual)
    query.awaitTermination()


# Change-log streams ----------------------------------------------------------


def _change_rows(batch: DataFrame, project: Callable[[DataFrame], DataFrame], bucket_width: int) -> DataFrame:
    latest = keep_latest(batch.drop("change_ts", "ingested_at"),
                         ["rec_id"], "change_id")
    return project(latest).withColumn(ROW_BUCKET, F.expr(f"rec_id div {bucket_width}"))


def _change_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                   project: Callable[[DataFrame], DataFrame], max_files: int | None,
                   bucket_width: int) -> DataFrame:
    """Run the stream; return the current rows (one per rec_id, latest change)."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_versions(_change_rows(batch, project, bucket_width), target, ["rec_id"], "change_id",
                        ROW_BUCKET)

    _run(_source(spark, source, CHANGE_SCHEMA, max_files), checkpoint, on_batch)
    schema = _change_rows(spark.createDataFrame([], CHANGE_SCHEMA), project, bucket_width).schema
    return current_versions(spark, target, ["rec_id"], "change_id", schema)


def _present(spark: SparkSession, current: DataFrame | None, columns: list[str], like: DataFrame) -> DataFrame:
    if current is None:
        return spark.createDataFrame([], like.select(*columns).schema)
    return current.filter("present").select(*columns)


def _image_rows(latest: DataFrame) -> DataFrame:
    return latest.select("rec_id", "change_id", (F.col("op") != "delete").alias("present"),
                         *[c for c in EVENT_COLUMNS if c != "rec_id"])


def stream_event_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Merge the change log landing in ``source`` into the table ``target``;
    return the current rows (deleted rows excluded)."""
    current = _change_stream(spark, source, target, checkpoint, _image_rows, max_files, bucket_width)
    return _present(spark, current, EVENT_COLUMNS, spark.createDataFrame([], EVENT_SCHEMA))


def _calculated_rows(policy: Policy) -> Callable[[DataFrame], DataFrame]:
    def project(latest: DataFrame) -> DataFrame:
        staged = with_steps(latest, live_steps(policy))
        present = (F.col("op") != "delete") & F.col("UpdatedAt").isNotNull()
        return staged.select(
            "rec_id", "change_id", present.alias("present"),
            *[F.col(helper).alias(out) for out, helper in CALCULATOR_OUTPUTS.items()],
        )
    return project


CALCULATED_COLUMNS = ["rec_id", *CALCULATOR_OUTPUTS]


def stream_calculate_durations(spark: SparkSession, source: str, target: str, checkpoint: str,
                               max_files: int | None = None, policy: Policy = DEFAULT_POLICY,
                               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Buckets and ledgers of every closed row, recomputed whenever a later
    change of the row arrives."""
    current = _change_stream(spark, source, target, checkpoint, _calculated_rows(policy), max_files,
                             bucket_width)
    like = spark.createDataFrame([], "rec_id bigint, " + ", ".join(f"{c} bigint" for c in CALCULATOR_OUTPUTS))
    return _present(spark, current, CALCULATED_COLUMNS, like)


def _open_rows(latest: DataFrame) -> DataFrame:
    present = (F.col("op") != "delete") & F.col("UpdatedAt").isNull() & F.col("emp_id").isNotNull()
    return latest.select("rec_id", "change_id", present.alias("present"), "emp_id", "Event", "CreatedAt")


def stream_open_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files: int | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Rows of the shard whose latest image is still open."""
    current = _change_stream(spark, source, target, checkpoint, _open_rows, max_files, bucket_width)
    like = spark.createDataFrame([], "rec_id bigint, emp_id string, Event string, CreatedAt timestamp_ntz")
    return _present(spark, current, ["rec_id", "emp_id", "Event", "CreatedAt"], like)


# Running totals over the events table -------------------------------------------

TOTAL_COLUMNS = ["emp_id", "work_date", "shift_s", "break_s", "n_rows"]


def _totals(ev: DataFrame) -> DataFrame:
    closed = ev.filter(F.col("UpdatedAt").isNotNull()).dropDuplicates(["rec_id"])
    dur = F.coalesce(F.col("Event_Duration"), F.lit(0))
    return closed.groupBy(emp_key().alias("emp_key"), F.to_date("UpdatedAt").alias("work_date")).agg(
        F.min("emp_id").alias("emp_id"),
        F.sum(F.when(is_shift(), dur).otherwise(F.lit(0))).cast("bigint").alias("shift_s"),
        F.sum(F.when(is_break(), dur).otherwise(F.lit(0))).cast("bigint").alias("break_s"),
        F.count(F.lit(1)).alias("n_rows"),
    )


TOTAL_KEY = ["emp_key", "null_emp", "work_date"]


def _total_rows(batch: DataFrame, batch_id: int, policy: Policy) -> DataFrame:
    rows = with_tier(batch, policy).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # NULL employee ids form a group of their own: keep them keyed.
    rows = rows.withColumn("emp_key", F.coalesce(F.col("emp_key"), F.lit("")))
    return rows.withColumn("null_emp", F.col("emp_id").isNull())


def _run_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                max_files: int | None, policy: Policy, partitions: int | None) -> DataFrame | None:
    """Run the totals stream; return the current totals (latest batch per group)."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Each day's rows go to one task, so a batch writes one file a day, not one for every task and day.
        rows = _total_rows(batch, batch_id, policy).repartition("work_date")
        append_versions(rows, target, TOTAL_KEY, "batch_id", "work_date")

    _run(_totals(_source(spark, source, EVENT_SCHEMA, max_files)), checkpoint, on_batch, mode="update",
         partitions=partitions)
    schema = _total_rows(_totals(spark.createDataFrame([], EVENT_SCHEMA)), 0, policy).schema
    return current_versions(spark, target, TOTAL_KEY, "batch_id", schema)


def stream_daily_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files: int | None = None, policy: Policy = DEFAULT_POLICY,
                        partitions: int | None = None) -> DataFrame:
    """Running shift and break totals per employee and end date."""
    current = _run_totals(spark, source, target, checkpoint, max_files, policy, partitions)
    if current is None:
        return spark.createDataFrame(
            [], "emp_id string, work_date date, shift_s bigint, break_s bigint, n_rows bigint")
    return current.select(*TOTAL_COLUMNS)


def stream_excess_breaks(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None, policy: Policy = DEFAULT_POLICY,
                         partitions: int | None = None) -> DataFrame:
    """Employee-days currently over their break allowance."""
    current = _run_totals(spark, source, target, checkpoint, max_files, policy, partitions)
    cols = ["emp_id", "work_date", "shift_s", "break_s", "tier", "allowance_s", "adjustment_s"]
    if current is None:
        return spark.createDataFrame(
            [], "emp_id string, work_date date, shift_s bigint, break_s bigint, tier int, "
                "allowance_s bigint, adjustment_s bigint")
    return current.filter("flagged").select(*cols)
