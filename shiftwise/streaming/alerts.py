"""Alerts on shifts that stay open long past their scheduled length.

The change log is read as a stream in the order in which it lands.  For every
record the state store keeps its distinct changes, so repeated and late ones
need no special care.  Each micro-batch appends, for the records it touched,
which changes leave a shift open beyond the time it was due.

Whether a shift is overdue also depends on how far the log has come.  So after
all available input is read, the shifts that are due by then are compared with
the alerts that stand, and only the difference is written to the alert log:
an alert is raised once, however often the job is stopped and started, and is
withdrawn when a late change shows that the shift was closed in time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, is_shift
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schema import CHANGE_SCHEMA
from shiftwise.session import find_paths
from shiftwise.streaming.jobs import DEFAULT_BUCKET_WIDTH, ROW_BUCKET, _run, _source
from shiftwise.streaming.merge import append_versions, current_versions, keep_latest

GRACE_SECONDS = 3600
ALERT_LOG = "rec_id bigint, run bigint, raised boolean, due_at timestamp_ntz"


def _record_changes(ch: DataFrame, grace_s: int, policy: Policy) -> DataFrame:
    """Every record's distinct changes; due_at is NULL unless they show an open shift."""
    open_shift = (F.col("op") != "delete") & is_shift() & F.col("UpdatedAt").isNull() & F.col("CreatedAt").isNotNull()
    minutes = F.coalesce("Scheduled_Duration", F.lit(policy.rollover_scheduled))
    change = F.struct(
        "change_id", "change_ts", F.when(open_shift, add_seconds("CreatedAt", minutes * 60 + grace_s)).alias("due_at"),
        F.when(open_shift, F.col("emp_id")).alias("emp_id"), F.when(open_shift, F.col("CreatedAt")).alias("CreatedAt"),
    )
    return ch.groupBy("rec_id").agg(F.collect_set(change).alias("changes"))


def _watched(records: DataFrame, batch_id: int) -> DataFrame:
    """Per record: the changes after which its shift stays open beyond its due time, and its last commit time."""
    ordered = records.withColumn("changes", F.array_sort("changes"))
    following = F.transform("changes", lambda c, i: F.struct(
        c["change_id"].alias("change_id"), c["due_at"].alias("due_at"), c["emp_id"].alias("emp_id"),
        c["CreatedAt"].alias("CreatedAt"), F.get("changes", i + 1)["change_ts"].alias("next_ts"),
    ))
    overruns = F.filter(following, lambda c: c["due_at"].isNotNull() & (c["next_ts"].isNull() | (c["next_ts"] > c["due_at"])))
    return ordered.select(
        "rec_id", F.lit(batch_id).cast("bigint").alias("batch_id"), overruns.alias("overruns"),
        F.array_max(F.transform("changes", lambda c: c["change_ts"])).alias("last_ts"),
        F.expr(f"rec_id div {DEFAULT_BUCKET_WIDTH}").alias(ROW_BUCKET),
    )


def alert_log(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised and withdrawn: rec_id, run (the number of the job's run), raised, due_at."""
    runs = [path.removesuffix("/_SUCCESS") for path in find_paths(spark, f"{target}/alerts/run-*/_SUCCESS")]
    return spark.read.schema(ALERT_LOG).parquet(*runs) if runs else spark.createDataFrame([], ALERT_LOG)


def _announce(spark: SparkSession, overdue: DataFrame, target: str) -> None:
    """Write which alerts are new and which no longer hold."""
    log = alert_log(spark, target)
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    standing = keep_latest(log, ["rec_id"], "run").filter("raised").select("rec_id", F.col("due_at").alias("was_due"))
    news = standing.join(overdue.select("rec_id", "due_at"), "rec_id", "full").filter("was_due IS NULL OR due_at IS NULL")
    news.select(
        "rec_id", F.lit(run).cast("bigint").alias("run"), F.col("due_at").isNotNull().alias("raised"),
        F.coalesce("due_at", "was_due").alias("due_at"),
    ).write.parquet(f"{target}/alerts/run-{uuid.uuid4().hex[:12]}")


def stream_overdue_shifts(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files: int | None = None, grace_s: int = GRACE_SECONDS,
                          policy: Policy = DEFAULT_POLICY, partitions: int | None = None) -> DataFrame:
    """Read what has landed in ``source``, update the alert log under ``target``,
    and return the alerts that stand: rec_id, emp_id, CreatedAt, due_at.

    A shift is due after its scheduled minutes and ``grace_s`` seconds.  It stays
    listed when it is closed later than that.
    """
    watched = f"{target}/watched"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_versions(_watched(batch, batch_id), watched, ["rec_id"], "batch_id", ROW_BUCKET)

    changes = _record_changes(_source(spark, source, CHANGE_SCHEMA, max_files), grace_s, policy)
    _run(changes, checkpoint, on_batch, mode="update", partitions=partitions)
    nothing = _watched(_record_changes(spark.createDataFrame([], CHANGE_SCHEMA), grace_s, policy), 0)
    current = current_versions(spark, watched, ["rec_id"], "batch_id", nothing.schema)
    current = nothing if current is None else current
    reached = F.lit(current.agg(F.max("last_ts")).first()[0]).cast("timestamp_ntz")
    first = F.get(F.filter("overruns", lambda c: c["due_at"] <= reached), F.lit(0))
    overdue = current.withColumn("first", first).filter("first IS NOT NULL").select(
        "rec_id", "first.emp_id", "first.CreatedAt", "first.due_at"
    )
    _announce(spark, overdue, target)
    return overdue
