"""Daily shift/break totals and the excess-break adjustment.

An employee-day is an employee (id compared without case) and the date an
event *ended*.  For each employee-day, S is the sum of shift durations and B
the sum of break durations.  When B exceeds the allowance of the tier S falls
in, the difference is deducted on the day's latest shift and latest break.

Everything is one partial aggregate per employee-day (map-side combine, so a
shared login holding a large share of all rows never lands in one task),
followed by a keyed patch of the few targeted rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import (
    emp_key,
    is_break,
    is_shift,
    ntz_literal,
    on_days,
    since_day,
)
from shiftwise.operators.updates import update_by_key, update_where
from shiftwise.policy import DEFAULT_POLICY, Policy

def _dur() -> Column:
    return F.coalesce(F.col("Event_Duration"), F.lit(0))


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, _dur()).otherwise(F.lit(0))).cast("bigint")


def tier_of(shift_s: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Tier number of a shift total, NULL when it falls in no tier."""
    expr = None
    for t in policy.break_tiers:
        cond = F.lit(True)
        if t.above is not None:
            cond = cond & (shift_s > t.above)
        if t.below is not None:
            cond = cond & (shift_s < t.below)
        expr = F.when(cond, F.lit(t.tier)) if expr is None else expr.when(cond, F.lit(t.tier))
    return expr


def allowance_of(tier: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Allowed break seconds of a tier."""
    expr = None
    for t in policy.break_tiers:
        cond = tier == t.tier
        expr = F.when(cond, F.lit(t.allowance)) if expr is None else expr.when(cond, F.lit(t.allowance))
    return expr.cast("bigint")


def with_tier(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add tier, allowance_s, adjustment_s and flagged (B > allowance)."""
    tier = tier_of(F.col("shift_s"), policy)
    return (
        totals.withColumn("tier", tier.cast("int"))
        .withColumn("allowance_s", allowance_of(F.col("tier"), policy))
        .withColumn("adjustment_s", (F.col("allowance_s") - F.col("break_s")).cast("bigint"))
        .withColumn("flagged", F.coalesce(F.col("break_s") > F.col("allowance_s"), F.lit(False)))
    )


def employee_day_totals(ev: DataFrame, with_targets: bool = False) -> DataFrame:
    """Shift and break seconds per (upper(emp_id), end date).

    Output: emp_key, emp_id (the group's lowest stored id), work_date,
    shift_s, break_s, n_rows and, with ``with_targets``, shift_id / break_id,
    the highest ``rec_id`` of the group's shift and break rows.  Expects one
    row per ``rec_id`` and only rows with an end time.
    """
    aggs = [
        F.min("emp_id").alias("emp_id"),
        _sum_if(is_shift()).alias("shift_s"),
        _sum_if(is_break()).alias("break_s"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    if with_targets:
        aggs += [
            F.max(F.when(is_shift(), F.col("rec_id"))).alias("shift_id"),
            F.max(F.when(is_break(), F.col("rec_id"))).alias("break_id"),
        ]
    return (
        ev.withColumn("emp_key", emp_key())
        .withColumn("work_date", F.to_date("UpdatedAt"))
        .groupBy("emp_key", "work_date")
        .agg(*aggs)
    )


def daily_totals(ev: DataFrame, first_day, last_day) -> DataFrame:
    """Shift and break seconds per employee and end date within a range."""
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day))
    return employee_day_totals(rows).select(
        "emp_id", "work_date", "shift_s", "break_s", "n_rows"
    )


def excess_breaks(ev: DataFrame, first_day, last_day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employee-days over their break allowance (NULL employee included)."""
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day))
    flagged = with_tier(employee_day_totals(rows), policy).filter("flagged")
    return flagged.select(
        "emp_id", "work_date", "shift_s", "break_s", "tier", "allowance_s", "adjustment_s"
    )


def missed_breaks(ev: DataFrame, first_day, last_day, work_s: int = 6 * 3600, rest_s: int = 600) -> DataFrame:
    """Employee-days with over ``work_s`` seconds of shifts and no single break
    of at least ``rest_s``; shorter breaks do not add up to one."""
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day) & F.col("emp_id").isNotNull())
    days = rows.groupBy(emp_key().alias("emp_key"), F.to_date("UpdatedAt").alias("work_date")).agg(
        F.min("emp_id").alias("emp_id"),
        _sum_if(is_shift()).alias("shift_s"),
        F.count_if(is_break()).alias("n_breaks"),
        F.greatest(F.lit(0), F.coalesce(F.max(F.when(is_break(), F.col("Event_Duration"))), F.lit(0)))
        .cast("bigint").alias("longest_break_s"),
    )
    return days.filter((F.col("shift_s") > work_s) & (F.col("longest_break_s") < rest_s)).select(
        "emp_id", "work_date", "shift_s", "n_breaks", "longest_break_s"
    )


def break_tier_daily_counts(ev: DataFrame, first_day, last_day,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day and tier: flagged employees, seconds to deduct, break seconds."""
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day) & F.col("emp_id").isNotNull())
    flagged = with_tier(employee_day_totals(rows), policy).filter("flagged")
    return flagged.groupBy("work_date", "tier").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum("adjustment_s").cast("bigint").alias("deduct_s"),
        F.sum("break_s").cast("bigint").alias("break_s"),
    )


def _latest(ev: DataFrame, cond: Column, first_day, last_day) -> DataFrame:
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day) & F.col("emp_id").isNotNull() & cond)
    return (
        rows.withColumn("emp_key", emp_key())
        .withColumn("work_date", F.to_date("UpdatedAt"))
        .groupBy("emp_key", "work_date")
        .agg(F.min("emp_id").alias("emp_id"), F.max("rec_id").alias("rec_id"))
        .select("emp_id", "work_date", "rec_id")
    )


def latest_shift(ev: DataFrame, first_day, last_day) -> DataFrame:
    """Highest-id shift of each employee-day (the latest inserted, not the
    latest in time)."""
    return _latest(ev, is_shift(), first_day, last_day)


def latest_break(ev: DataFrame, first_day, last_day) -> DataFrame:
    """Highest-id break of each employee-day."""
    return _latest(ev, is_break(), first_day, last_day)


def adjustment_targets(ev: DataFrame, first_day, last_day,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows the break adjuster modifies for days in a range.

    One row per flagged employee-day and target ('shift': its highest-id
    shift row; 'break': its highest-id break row).  A day without a shift
    gets only its break target and ``missing_shift`` = true.  Rows without an
    employee are not adjusted.  Columns: work_date, tier, emp_id, rec_id,
    target, amount, missing_shift.
    """
    rows = ev.filter(on_days("UpdatedAt", first_day, last_day) & F.col("emp_id").isNotNull())
    flagged = with_tier(employee_day_totals(rows, with_targets=True), policy).filter("flagged")
    targets = F.array(
        F.struct(F.lit("shift").alias("target"), F.col("shift_id").alias("rec_id")),
        F.struct(F.lit("break").alias("target"), F.col("break_id").alias("rec_id")),
    )
    return (
        flagged.select(
            "work_date",
            "tier",
            "emp_id",
            F.col("adjustment_s").alias("amount"),
            F.col("shift_id").isNull().alias("missing_shift"),
            F.explode(targets).alias("t"),
        )
        .filter(F.col("t.rec_id").isNotNull())
        .select(
            "work_date", "tier", "emp_id", F.col("t.rec_id").alias("rec_id"),
            F.col("t.target").alias("target"), "amount", "missing_shift",
        )
    )


def adjustment_values(amount: Column, adj_time: Column, policy: Policy) -> dict[str, Column]:
    """What the adjuster writes on a row it changes."""
    return {
        "Adjustment": amount.cast("bigint"),
        "Adj_Type": F.lit(policy.adjust_type).cast("bigint"),
        "Comment": F.lit(policy.adjust_comment),
        "Adjuster": F.lit(policy.adjuster),
        "adj_time": adj_time,
    }


def adjustment_patches(targets: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The column values written on each adjusted row (one row per rec_id)."""
    amounts = targets.groupBy("rec_id").agg(F.min("amount").alias("amount"))
    values = adjustment_values(F.col("amount"), ntz_literal(as_of), policy)
    return amounts.select("rec_id", *[value.alias(name) for name, value in values.items()])


def run_date(as_of) -> _dt.date:
    """The calendar date of a run time (``datetime`` or ISO text)."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return as_of.date() if isinstance(as_of, _dt.datetime) else as_of


def previous_day(as_of) -> _dt.date:
    """The day before the run's date."""
    return run_date(as_of) - _dt.timedelta(days=1)


def adjust_excess_breaks(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                         targets: DataFrame | None = None) -> DataFrame:
    """Deduct yesterday's excess break time (relative to ``as_of``).

    The full amount goes on both the latest shift and the latest break of
    each flagged employee-day (the break alone when there is no shift).
    Totals ignore existing adjustments, so a rerun with the same ``as_of``
    changes nothing.  Buckets and ledgers are not reset.  Pass a saved
    adjustment report of that day as ``targets`` to use its rows.
    """
    day = previous_day(as_of)
    if targets is None:
        targets = adjustment_targets(ev, day, day, policy)
    return update_by_key(ev, adjustment_patches(targets, as_of, policy), on_days("UpdatedAt", day))


def adjustment_report(ev: DataFrame, first_day, last_day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The adjuster's log as a table, with the day's flagged-employee count."""
    targets = adjustment_targets(ev, first_day, last_day, policy)
    per_day = (
        targets.select("work_date", "emp_id").distinct()
        .groupBy("work_date").agg(F.count(F.lit(1)).alias("employees_flagged"))
    )
    # One row per day of the requested range at most: a proven bound.
    return targets.join(F.broadcast(per_day), "work_date").select(
        "work_date", "tier", "emp_id", "rec_id", "target", "amount", "missing_shift",
        "employees_flagged",
    )


# Legacy and draft variants ------------------------------------------------


def daily_break_totals(ev: DataFrame, first_day=None, last_day=None, since=None) -> DataFrame:
    """Legacy totals over break rows only, per employee and end date.

    break_s sums all the group's durations; shift_s only those whose type is
    a shift (normally 0); break_id is the lowest id of the group.  The scope
    is a day range or, with ``since``, every day from then on.
    """
    scope = since_day("UpdatedAt", since) if since is not None else on_days(
        "UpdatedAt", first_day, last_day
    )
    rows = ev.filter(scope & is_break())
    return (
        rows.withColumn("emp_key", emp_key())
        .withColumn("work_date", F.to_date("UpdatedAt"))
        .groupBy("emp_key", "work_date")
        .agg(
            F.min("emp_id").alias("emp_id"),
            F.min("rec_id").alias("break_id"),
            _sum_if(is_shift()).alias("shift_s"),
            F.sum(_dur()).cast("bigint").alias("break_s"),
        )
    )


def _shift_named_rows(ev: DataFrame, scope: Column) -> DataFrame:
    rows = ev.filter(scope & F.col("emp_id").isNotNull() & (F.upper("Event") == "SHIFT"))
    return (
        rows.groupBy(emp_key().alias("emp_key"), F.to_date("UpdatedAt").alias("work_date"))
        .agg(F.max("rec_id").alias("shift_id"))
    )


def attach_latest_shift(ev: DataFrame, first_day, last_day) -> DataFrame:
    """Break-total groups with the highest id of a row whose ``Event`` (not
    type) is 'shift' for the same employee and end date."""
    totals = daily_break_totals(ev, first_day, last_day)
    shifts = _shift_named_rows(ev, on_days("UpdatedAt", first_day, last_day))
    return totals.join(shifts, ["emp_key", "work_date"], "left").select(
        "emp_id", "work_date", "break_id", "shift_id"
    )


def adjust_breaks_lookback(ev: DataFrame, as_of, days: int = 7,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Legacy adjustment over every end date from ``days`` days before the
    run's date on (no upper bound).

    Groups hold break rows only, so S is normally 0 and the smallest
    allowance applies.  Targets: the group's lowest id and the latest row
    named 'shift' of the same employee and end date.
    """
    first = run_date(as_of) - _dt.timedelta(days=days)
    totals = with_tier(daily_break_totals(ev, since=first), policy).filter("flagged")
    shifts = _shift_named_rows(ev, since_day("UpdatedAt", first))
    groups = totals.join(shifts, ["emp_key", "work_date"], "left")
    targets = groups.select(
        F.col("adjustment_s").alias("amount"),
        F.explode(F.array("break_id", "shift_id")).alias("rec_id"),
    ).filter(F.col("rec_id").isNotNull())
    return update_by_key(ev, adjustment_patches(targets, as_of, policy), since_day("UpdatedAt", first))


def _record_seconds() -> tuple[Column, Column, Column]:
    """A record's raw and net shift seconds and its net break seconds."""
    d = F.col("Event_Duration")
    n = d + F.coalesce(F.col("Adjustment"), F.lit(0))
    zero = F.lit(0).cast("bigint")
    return (
        F.when(is_shift(), d).otherwise(zero), F.when(is_shift(), n).otherwise(zero), F.when(is_break(), n).otherwise(zero)
    )


def record_net_totals(ev: DataFrame, day) -> DataFrame:
    """Per record ended on ``day``: raw shift seconds and shift/break seconds
    net of the existing adjustment (NULL when the duration is NULL)."""
    s, ns, b = _record_seconds()
    return ev.filter(on_days("UpdatedAt", day)).select(
        "rec_id", s.alias("shift_s"), ns.alias("net_shift_s"), b.alias("net_break_s")
    )


def adjust_breaks_per_record(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Draft adjustment that judges each record ended yesterday on its own.

    Tier 1 compares the record's net shift seconds, tiers 2 and 3 its raw
    shift seconds; break seconds are net of the existing adjustment.  All
    tiers read one snapshot and the highest matching tier number wins.  The
    adjustment netted is overwritten, so reruns may change it again.
    """
    s, ns, b = _record_seconds()
    t1, t2, t3 = policy.break_tiers

    def tier_test(t, shift: Column) -> Column:
        cond = b > t.allowance
        if t.above is not None:
            cond = cond & (shift > t.above)
        if t.below is not None:
            cond = cond & (shift < t.below)
        return F.coalesce(cond, F.lit(False))

    amount = (
        F.when(tier_test(t3, s), F.lit(t3.allowance) - b)
        .when(tier_test(t2, s), F.lit(t2.allowance) - b)
        .when(tier_test(t1, ns), F.lit(t1.allowance) - b)
    )
    judged = on_days("UpdatedAt", previous_day(as_of)) & amount.isNotNull()
    return update_where(ev, judged, adjustment_values(amount, ntz_literal(as_of), policy))


__all__ = [
    "adjust_breaks_lookback",
    "adjust_breaks_per_record",
    "adjust_excess_breaks",
    "adjustment_report",
    "adjustment_targets",
    "attach_latest_shift",
    "break_tier_daily_counts",
    "daily_break_totals",
    "daily_totals",
    "employee_day_totals",
    "excess_breaks",
    "latest_break",
    "latest_shift",
    "previous_day",
    "run_date",
    "record_net_totals",
    "tier_of",
    "with_tier",
]
