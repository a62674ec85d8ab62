"""Ledger summaries and approximate analytics over the events table.

All of them are partial aggregates (combined map-side before the shuffle),
so a key holding a large share of the rows never concentrates raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import emp_key, is_break, is_shift

def _sum0(c: str):
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")


def daily_shift_summary(ev: DataFrame) -> DataFrame:
    """Stored ledgers per employee and start date, with the number of events
    still missing a ledger."""
    uncalculated = F.when(
        F.col("std_bill_dur").isNull() | F.col("grav_bill_duration").isNull()
        | F.col("std_payroll_dur").isNull() | F.col("grav_payroll_dur").isNull(), 1
    ).otherwise(0)
    return (
        ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(emp_key().alias("emp_key"), F.to_date("CreatedAt").alias("work_date"))
        .agg(
            F.min("emp_id").alias("emp_id"),
            _sum0("std_bill_dur").alias("std_bill_s"),
            _sum0("grav_bill_duration").alias("grav_bill_s"),
            _sum0("std_payroll_dur").alias("std_payroll_s"),
            _sum0("grav_payroll_dur").alias("grav_payroll_s"),
            F.count(F.lit(1)).alias("n_events"),
            F.sum(uncalculated).cast("bigint").alias("n_uncalculated"),
        )
        .select("emp_id", "work_date", "std_bill_s", "grav_bill_s", "std_payroll_s",
                "grav_payroll_s", "n_events", "n_uncalculated")
    )


def campaign_daily_ledger(ev: DataFrame) -> DataFrame:
    """Billing and payroll seconds per campaign, line of business, site and
    start date (stored values, NULL a group of its own)."""
    z = F.lit(0)
    bill = F.coalesce(F.col("std_bill_dur"), z) + F.coalesce(F.col("grav_bill_duration"), z)
    pay = F.coalesce(F.col("std_payroll_dur"), z) + F.coalesce(F.col("grav_payroll_dur"), z)
    keys = ["Campaign_Name", "Lob", "Site_Location", "work_date"]
    # Sum per employee first: the distinct employee count is then a count of
    # non-NULL keys in the second aggregate.
    per_employee = (
        ev.filter(F.col("CreatedAt").isNotNull())
        .groupBy("Campaign_Name", "Lob", "Site_Location", F.to_date("CreatedAt").alias("work_date"),
                 emp_key().alias("k"))
        .agg(F.sum(bill).alias("bill"), F.sum(pay).alias("pay"), F.count(F.lit(1)).alias("n"))
    )
    return per_employee.groupBy(*keys).agg(
        F.sum("bill").cast("bigint").alias("bill_s"),
        F.sum("pay").cast("bigint").alias("payroll_s"),
        F.sum("n").cast("bigint").alias("n_events"),
        F.count("k").alias("n_employees"),
    )


def labour_cost_subtotals(ev: DataFrame) -> DataFrame:
    """Billing and payroll seconds by site, campaign and team, with the subtotals
    of every combination of the three and the grand total.

    ``by_site``, ``by_campaign`` and ``by_team`` say which columns a row is a total
    for; the others are NULL, as are columns that have no stored value.
    """
    bill = F.coalesce("std_bill_dur", F.lit(0)) + F.coalesce("grav_bill_duration", F.lit(0))
    pay = F.coalesce("std_payroll_dur", F.lit(0)) + F.coalesce("grav_payroll_dur", F.lit(0))
    keys = {"by_site": "Site_Location", "by_campaign": "Campaign_Name", "by_team": "Team"}
    # The finest totals first: only these few rows are repeated for the subtotals.
    finest = ev.groupBy(*keys.values()).agg(
        F.sum(bill).alias("bill"), F.sum(pay).alias("pay"), F.count(F.lit(1)).alias("n"))
    return finest.cube(*keys.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in keys.items()],
        F.sum("bill").cast("bigint").alias("bill_s"),
        F.sum("pay").cast("bigint").alias("payroll_s"),
        F.sum("n").cast("bigint").alias("n_events"),
    )


def monthly_payroll_totals(ev: DataFrame) -> DataFrame:
    """Payroll seconds per employee and calendar month of the event start."""
    uncalculated = F.when(
        F.col("std_payroll_dur").isNull() | F.col("grav_payroll_dur").isNull(), 1
    ).otherwise(0)
    out = (
        ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(emp_key().alias("emp_key"), F.trunc(F.to_date("CreatedAt"), "month").alias("month"))
        .agg(
            F.min("emp_id").alias("emp_id"),
            _sum0("std_payroll_dur").alias("std_payroll_s"),
            _sum0("grav_payroll_dur").alias("grav_payroll_s"),
            F.sum(uncalculated).cast("bigint").alias("n_uncalculated"),
        )
    )
    return out.select(
        "emp_id", "month", "std_payroll_s", "grav_payroll_s",
        (F.col("std_payroll_s") + F.col("grav_payroll_s")).alias("payroll_s"), "n_uncalculated",
    )


def approx_daily_headcount(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees starting an event each day (HyperLogLog++).
    Repeated rows do not change a distinct count, so no de-duplication is needed."""
    return (
        ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull())
        .groupBy(F.to_date("CreatedAt").alias("work_date"))
        .agg(F.approx_count_distinct(emp_key(), rsd).alias("headcount"))
    )


def approx_shift_length_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile shift length per site
    (rank error at most n / accuracy) with the exact shift count."""
    shifts = ev.filter(is_shift() & F.col("UpdatedAt").isNotNull() & F.col("Event_Duration").isNotNull())
    q = F.percentile_approx("Event_Duration", [0.5, 0.9, 0.99], accuracy)
    return (
        shifts.groupBy("Site_Location")
        .agg(F.count(F.lit(1)).alias("n_shifts"), q.alias("_q"))
        .select(
            "Site_Location", "n_shifts",
            F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"),
        )
    )


def top_break_takers(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` employees with the most break seconds, ties broken by id.

    Totals are exact partial aggregates; the top-k is a distributed
    take-ordered (each partition keeps its own k before the merge).
    """
    dur = F.coalesce(F.col("Event_Duration"), F.lit(0))
    totals = (
        ev.filter(F.col("emp_id").isNotNull())
        .groupBy(emp_key().alias("emp_key"))
        .agg(
            F.min("emp_id").alias("emp_id"),
            F.sum(F.when(is_break(), dur).otherwise(F.lit(0))).cast("bigint").alias("break_s"),
        )
    )
    return totals.orderBy(F.col("break_s").desc(), F.col("emp_id").asc()).limit(k).select(
        "emp_id", "break_s"
    )
