"""Interval analytics per employee: overlaps, merged periods, staffing, outliers.

A shared login may hold a large share of all rows, so nothing here sorts an
employee's raw rows in one task.  Overlaps and merged periods need, for each
interval, counts (or a running maximum) over all earlier marks of the same
employee.  Those prefix values are split in two levels:

* per (employee, time bucket) totals, accumulated over the buckets before
  the current one -- one row per bucket, bounded by the time span, not by
  the row count;
* a window inside one (employee, bucket) -- bounded by the bucket width.

``bucket_seconds`` sets the width: smaller buckets bound the inner windows
more tightly at the cost of more bucket rows.  No pairs of intervals are ever
generated.  The few projected columns of the input intervals are saved once
in the checkpoint folder, since every branch of these plans reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, emp_key, is_shift, micros_between, seconds_between

SECOND = 1_000_000  # in the microseconds that exact times are counted in


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return seconds_between(_epoch(), F.col(c) if isinstance(c, str) else c)


def from_epoch_seconds(c: Column) -> Column:
    return add_seconds(_epoch(), c)


def epoch_micros(c: str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return micros_between(_epoch(), c)


def from_epoch_micros(c: Column) -> Column:
    return from_epoch_seconds(c.cast("decimal(20,0)") / SECOND)


def _prefix(marks: DataFrame, values: dict[str, tuple[str, bool, str]], bucket: int) -> DataFrame:
    """Running totals per employee at each time that has a mark.

    ``marks`` has k, t (a whole number) and one column per value.  ``values``
    maps an output name to (mark column, inclusive, "sum"/"max"): the aggregate
    of that column over the marks of the same k with t' < t, or t' <= t when
    inclusive.  Returns k, t and the outputs.

    Marks are first combined per time, so with times in whole seconds a window
    over one employee and hour has at most 3,600 rows, however many events there are.
    """
    agg_fn = {"sum": F.sum, "max": F.max}
    hows = {col: how for col, _, how in values.values()}
    # One shuffle by employee and bucket serves this step, the windows and the bucket totals.
    # The join below would push a different null check under each of its sides, and each would
    # then shuffle for itself; with both checks here, they share it.
    dealt = marks.select("k", "t", F.expr(f"t div {bucket}").alias("_b"), *hows).filter(
        "k IS NOT NULL AND _b IS NOT NULL"
    ).repartition("k", "_b")
    seconds = dealt.groupBy("k", "_b", "t").agg(*[agg_fn[how](col).alias(col) for col, how in hows.items()])
    inner = Window.partitionBy("k", "_b").orderBy("t")
    within = seconds.select(
        "k", "_b", "t",
        *[
            agg_fn[how](col).over(inner.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
            .alias(f"_in_{name}")
            for name, (col, inclusive, how) in values.items()
        ],
    )
    # Totals of all earlier buckets: one row per (employee, bucket), bounded
    # by the time span.
    earlier = Window.partitionBy("k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = seconds.groupBy("k", "_b").agg(*[agg_fn[how](col).alias(col) for col, how in hows.items()])
    prior = buckets.select(
        "k", "_b", *[agg_fn[how](col).over(earlier).alias(f"_prior_{name}") for name, (col, _, how) in values.items()]
    )
    outs = []
    for name, (_, _, how) in values.items():
        a, b = F.col(f"_prior_{name}"), F.col(f"_in_{name}")
        total = F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) if how == "sum" else F.greatest(a, b)
        outs.append(total.alias(name))
    return within.join(prior, ["k", "_b"]).select("k", "t", *outs)


def _start_and_end_marks(rows: DataFrame) -> DataFrame:
    """One mark at each interval's start (is_s) and one at its end (is_e)."""
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return rows.select("k", F.col("s").alias("t"), one.alias("is_s"), zero.alias("is_e")).unionByName(
        rows.select("k", F.col("e").alias("t"), zero.alias("is_s"), one.alias("is_e"))
    )


def overlapping_events(ev: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Closed shifts overlapping other shifts of the same employee.

    Intervals are half-open [CreatedAt, UpdatedAt); touching does not count
    and empty or inverted rows never overlap.  For a shift a, the shifts
    b != a with b.start < a.end and a.start < b.end number
    #(b.start < a.end) - #(b.end <= a.start) - 1, two running totals.
    """
    shifts = ev.filter(
        is_shift() & F.col("emp_id").isNotNull() & F.col("UpdatedAt").isNotNull()
        & (F.col("UpdatedAt") > F.col("CreatedAt"))
    ).select("rec_id", "emp_id", emp_key().alias("k"),
             epoch_micros("CreatedAt").alias("s"), epoch_micros("UpdatedAt").alias("e")).checkpoint()
    counts = _prefix(_start_and_end_marks(shifts), {"starts_before": ("is_s", False, "sum"),
                                                    "ends_upto": ("is_e", True, "sum")}, bucket_seconds * SECOND).checkpoint()
    at_end = counts.select("k", F.col("t").alias("e"), "starts_before")
    at_start = counts.select("k", F.col("t").alias("s"), "ends_upto")
    n = (F.col("starts_before") - F.col("ends_upto") - 1).cast("bigint")
    return (
        shifts.join(at_end, ["k", "e"]).join(at_start, ["k", "s"])
        .select("rec_id", "emp_id", n.alias("n_overlapping")).filter(F.col("n_overlapping") > 0)
    )


def _periods(rows: DataFrame, bucket: int) -> DataFrame:
    """The maximal periods that the closed intervals [s, e] of each k cover:
    k, period (start), end, n (intervals) and the lowest emp_id, if ``rows`` has one.

    A start s opens a period when all intervals that started earlier have ended
    before s, so only starts need to be put in order.  Every interval then
    belongs to the latest period start at or before its own start.
    """
    names = [F.min("emp_id").alias("emp_id")] if "emp_id" in rows.columns else []
    # Intervals that start at the same time belong to the same period.
    starts = rows.groupBy("k", F.col("s").alias("t")).agg(
        F.max("e").alias("end"), F.count(F.lit(1)).alias("n"), *names
    ).checkpoint()
    reached = _prefix(starts, {"reached": ("end", False, "max")}, bucket)
    opened = reached.select("k", "t", F.when(F.coalesce(F.col("reached") < F.col("t"), F.lit(True)), F.col("t")).alias("start"))
    owner = _prefix(opened, {"period": ("start", True, "max")}, bucket)
    return starts.join(owner, ["k", "t"]).groupBy("k", "period").agg(
        F.max("end").alias("end"), F.sum("n").alias("n"), *names
    )


def merge_work_intervals(ev: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per employee, the maximal periods covered by closed events of any type.

    Intervals are closed [CreatedAt, UpdatedAt]: an event starting exactly
    at the current end continues the period, any gap starts a new one.
    """
    rows = ev.filter(
        F.col("emp_id").isNotNull() & F.col("UpdatedAt").isNotNull() & F.col("CreatedAt").isNotNull()
        & (F.col("UpdatedAt") >= F.col("CreatedAt"))
    ).select("emp_id", emp_key().alias("k"),
             epoch_micros("CreatedAt").alias("s"), epoch_micros("UpdatedAt").alias("e")).checkpoint()
    names = rows.groupBy("k").agg(F.min("emp_id").alias("emp_id"))
    return _periods(rows.drop("emp_id"), bucket_seconds * SECOND).join(names, "k").select(
        "emp_id",
        from_epoch_micros(F.col("period")).alias("period_start"),
        from_epoch_micros(F.col("end")).alias("period_end"),
        F.col("n").alias("n_events"),
        F.expr(f"(end - period) div {SECOND}").alias("span_s"),
    )


def missed_rest_periods(ev: DataFrame, min_rest_h: int = 11, bucket_seconds: int = 3600) -> DataFrame:
    """Duties so long that no rest of ``min_rest_h`` hours fits into the 24 hours
    after their start.

    An employee rests while none of their shifts runs; only rests of at least
    ``min_rest_h`` hours end a duty.  Shifts are first merged into periods, whose
    number is bounded by the time span, so a login that many people share is no
    larger than others where periods are put in order.
    """
    rows = ev.filter(is_shift() & F.col("emp_id").isNotNull() & (F.col("UpdatedAt") > F.col("CreatedAt"))).select(
        "emp_id", emp_key().alias("k"), epoch_micros("CreatedAt").alias("s"), epoch_micros("UpdatedAt").alias("e")
    ).checkpoint()
    in_order = Window.partitionBy("k").orderBy("period")
    rest = F.col("period") - F.lag("end").over(in_order)
    begins = F.coalesce(F.col("rest") >= min_rest_h * 3600 * SECOND, F.lit(True))
    duties = (
        _periods(rows, bucket_seconds * SECOND).withColumn("rest", rest).withColumn("begins", begins)
        .withColumn("duty", F.count_if("begins").over(in_order))
        .groupBy("k", "duty").agg(
            F.min("emp_id").alias("emp_id"), F.min("period").alias("start"), F.max("end").alias("end"),
            F.sum("n").alias("n_shifts"), F.max(F.when(~F.col("begins"), F.col("rest"))).alias("longest"),
        )
    )
    return duties.filter(F.col("end") - F.col("start") > (24 - min_rest_h) * 3600 * SECOND).select(
        "emp_id", from_epoch_micros(F.col("start")).alias("duty_start"), from_epoch_micros(F.col("end")).alias("duty_end"),
        "n_shifts", F.expr(f"coalesce(longest, 0L) div {SECOND}").alias("longest_rest_s"),
    )


# The end of shifts that are still open, in epoch seconds: after any event.
_STILL_OPEN = 1 << 40


def _covered_until(periods: DataFrame, times: DataFrame, bucket: int) -> DataFrame:
    """For each k and t of ``times``: ``covered``, the seconds that the periods of k
    cover before t, and ``last_end``, the end of the last one begun by t.

    The covered time is the length of all periods begun, less what the last of
    them has after t.
    """
    marks = periods.select(
        "k", F.col("period").alias("t"), (F.col("end") - F.col("period")).alias("length"), "end"
    ).unionByName(times, allowMissingColumns=True)
    begun = _prefix(marks, {"length_begun": ("length", True, "sum"), "last_end": ("end", True, "max")}, bucket)
    ahead = F.greatest(F.lit(0), F.coalesce(F.col("last_end") - F.col("t"), F.lit(0)))
    return begun.select("k", "t", (F.col("length_begun") - ahead).alias("covered"), "last_end").checkpoint()


def activities_outside_shifts(ev: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Closed breaks and other activities that no shift of the employee fully
    covers, with the number of seconds left uncovered.

    Shifts are first merged into periods.  Most activities end within the period
    in which they start, and are left out as soon as that is known.  For the others,
    the covered time is the difference between what is covered up to their end and
    up to their start.  An open shift covers everything from its start on.
    """
    rows = ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull()).select(
        "rec_id", "emp_id", "Event", "CreatedAt", "UpdatedAt", emp_key().alias("k"), is_shift().alias("shift"),
        epoch_seconds("CreatedAt").alias("s"), epoch_seconds("UpdatedAt").alias("e"),
    ).checkpoint()
    shifts = rows.filter("shift").select("k", "s", F.coalesce("e", F.lit(_STILL_OPEN)).alias("e")).filter("e > s")
    activities = rows.filter("NOT shift AND e > s").drop("shift")
    periods = _periods(shifts, bucket_seconds).checkpoint()
    at_start = _covered_until(periods, activities.select("k", F.col("s").alias("t")), bucket_seconds)
    leaving = (
        activities.join(at_start.withColumnsRenamed({"t": "s", "covered": "covered_to_start"}), ["k", "s"])
        .filter("last_end IS NULL OR e > last_end").drop("last_end").checkpoint()
    )
    at_end = _covered_until(periods, leaving.select("k", F.col("e").alias("t")), bucket_seconds)
    uncovered = F.col("e") - F.col("s") - (F.col("covered") - F.col("covered_to_start"))
    return (
        leaving.join(at_end.withColumnRenamed("t", "e"), ["k", "e"])
        .select("rec_id", "emp_id", "Event", "CreatedAt", "UpdatedAt", uncovered.cast("bigint").alias("uncovered_s"))
        .filter("uncovered_s > 0")
    )


def hourly_staffing(ev: DataFrame) -> DataFrame:
    """Distinct employees on shift and shift seconds per site and clock hour.

    Each shift [CreatedAt, UpdatedAt) is expanded into the clock hours it
    overlaps by at least one second (bounded by its own length).  Seconds are
    first summed per (site, hour, employee), so the distinct count is a plain
    count of the second aggregate; both levels combine map-side.
    """
    shifts = ev.filter(
        is_shift() & F.col("emp_id").isNotNull() & (F.col("UpdatedAt") > F.col("CreatedAt"))
    ).select(
        "Site_Location", emp_key().alias("k"),
        epoch_seconds("CreatedAt").alias("s"), epoch_seconds("UpdatedAt").alias("e"),
    )
    hours = shifts.withColumn(
        "h", F.explode(F.sequence(F.floor(F.col("s") / 3600), F.floor((F.col("e") - 1) / 3600)))
    )
    overlap = F.least(F.col("e"), (F.col("h") + 1) * 3600) - F.greatest(F.col("s"), F.col("h") * 3600)
    per_employee = hours.groupBy("Site_Location", "h", "k").agg(F.sum(overlap).alias("secs"))
    return (
        per_employee.groupBy("Site_Location", "h")
        .agg(F.count(F.lit(1)).alias("n_employees"), F.sum("secs").cast("bigint").alias("shift_s"))
        .select("Site_Location", from_epoch_seconds(F.col("h") * 3600).alias("hour_start"),
                "n_employees", "shift_s")
    )


def shift_length_outliers(ev: DataFrame, min_shifts: int = 5) -> DataFrame:
    """Shifts longer than twice, or shorter than half, the employee's lower
    median shift length (employees with at least ``min_shifts`` shifts).

    The median is exact: shifts are first counted per (employee, duration),
    so the ordered window per employee holds one row per distinct duration,
    which is bounded by the range of durations rather than the row count.
    """
    shifts = ev.filter(
        is_shift() & F.col("emp_id").isNotNull() & F.col("UpdatedAt").isNotNull()
        & (F.col("Event_Duration") > 0)
    ).select("rec_id", "emp_id", emp_key().alias("k"), "Event_Duration")
    by_value = shifts.groupBy("k", "Event_Duration").agg(F.count(F.lit(1)).alias("c"))
    per_emp = Window.partitionBy("k")
    ordered = per_emp.orderBy("Event_Duration").rowsBetween(Window.unboundedPreceding, 0)
    ranked = by_value.select(
        "k", "Event_Duration",
        F.sum("c").over(ordered).alias("cum"),
        F.sum("c").over(per_emp).alias("n"),
    )
    medians = (
        ranked.filter((F.col("n") >= min_shifts) & (F.col("cum") >= F.ceil(F.col("n") / 2)))
        .groupBy("k").agg(F.min("Event_Duration").alias("median_s"))
    ).checkpoint()  # saved, so that the join can split an employee with very many shifts
    d, m = F.col("Event_Duration"), F.col("median_s")
    return shifts.join(medians, "k").filter((d > 2 * m) | (2 * d < m)).select(
        "rec_id", "emp_id", "Event_Duration", F.col("median_s").cast("bigint").alias("median_s")
    )
