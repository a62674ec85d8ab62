"""Planning figures: staffing forecasts and distinct employees over many days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, date_literal, emp_key, seconds_between
from shiftwise.operators.intervals import hourly_staffing

WEEK_HOURS = 168


def forecast_staffing(ev: DataFrame, first_day, weeks: int = 4) -> DataFrame:
    """Expected employees on shift per site and hour of the week from ``first_day``.

    Only events that ended before ``first_day`` count.  An hour is expected to
    be staffed as it was on average in the last ``weeks`` weeks at the same hour
    of the week; hours before a site's first shift are left out of its average.
    """
    start = date_literal(first_day).cast("timestamp_ntz")
    curve = hourly_staffing(ev.filter(F.col("UpdatedAt") < start)).filter(F.col("Site_Location").isNotNull())
    ago = F.col("hours_ago")
    by_hour = (
        curve.withColumn("hours_ago", (seconds_between("hour_start", start) / 3600).cast("int"))
        .groupBy("Site_Location", F.pmod(-ago, F.lit(WEEK_HOURS)).alias("hour"))
        .agg(F.sum(F.when(ago <= weeks * WEEK_HOURS, F.col("n_employees"))).alias("recent"), F.max(ago).alias("oldest"))
    )
    # At most one entry for each hour of the week.
    sites = by_hour.groupBy("Site_Location").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "recent"))).alias("recent"), F.max("oldest").alias("oldest")
    )
    seen = F.least(F.lit(weeks), F.greatest(F.lit(1), F.floor((F.col("oldest") + F.col("hour")) / WEEK_HOURS)))
    return sites.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))).select(
        "Site_Location",
        add_seconds(start, F.col("hour") * 3600).alias("hour_start"),
        (F.coalesce(F.col("recent")[F.col("hour")], F.lit(0)) / seen).alias("forecast"),
    )


def headcount_sketches(ev: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable sketch a day of the employees who started an event on it.

    Repeated rows do not change a sketch.  A sketch has at most 2 ** ``precision`` bytes.
    """
    return (
        ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(F.to_date("CreatedAt").alias("work_date"))
        .agg(F.hll_sketch_agg(emp_key(), F.lit(precision)).alias("employees"))
    )


def rolling_headcount(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct employees over the ``days`` days up to each date.

    Reads daily sketches only.  Dates run to the last one that has a sketch;
    those with no event in their whole window are left out.
    """
    last = F.max("work_date").over(Window.partitionBy(F.lit(0)))  # one row a day
    return (
        sketches.withColumn("last", last)
        .select("employees", F.explode(F.sequence(
            "work_date", F.least(F.date_add("work_date", days - 1), F.col("last")))).alias("work_date"))
        .groupBy("work_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("headcount"))
    )
