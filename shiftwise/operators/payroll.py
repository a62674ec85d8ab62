"""Overtime, and past pay periods recalculated under the current rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, emp_key, midnight, on_days
from shiftwise.functions.durations import CALCULATOR_OUTPUTS, live_steps, with_steps
from shiftwise.operators.breaks import adjustment_values
from shiftwise.operators.updates import update_by_key
from shiftwise.policy import DEFAULT_POLICY, Policy

PAYROLL = ("std_payroll_dur", "grav_payroll_dur")
BILLING = ("std_bill_dur", "grav_bill_duration")
# The nightly job runs this long after midnight.
RUN_DELAY_SECONDS = 300


def _sum_both(first: str, second: str):
    return F.sum(F.coalesce(F.col(first), F.lit(0)) + F.coalesce(F.col(second), F.lit(0))).cast("bigint")


def weekly_overtime(ev: DataFrame, weekly_hours: int = 40) -> DataFrame:
    """Employees' weeks (Monday to Sunday, by start) with more than
    ``weekly_hours`` of stored payroll time.

    Unpaid time is negative and reduces the total.  ``n_uncalculated`` counts
    the events whose ledgers are not filled yet, which may still change it.
    """
    rows = ev.filter(F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull())
    weeks = rows.groupBy(emp_key().alias("emp_key"), F.trunc(F.to_date("CreatedAt"), "week").alias("week_start")).agg(
        F.min("emp_id").alias("emp_id"),
        _sum_both(*PAYROLL).alias("payroll_s"),
        F.count_if(F.col(PAYROLL[0]).isNull() | F.col(PAYROLL[1]).isNull()).alias("n_uncalculated"),
    )
    return weeks.filter(F.col("payroll_s") > weekly_hours * 3600).select(
        "emp_id", "week_start", "payroll_s",
        (F.col("payroll_s") / 3600 - weekly_hours).alias("overtime_h"), "n_uncalculated",
    )


def adjust_period(ev: DataFrame, targets: DataFrame, first_day, last_day,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The table after the excess-break adjustment of every day of a period.

    ``targets`` is the period's adjustment report.  Each row is stamped with the
    time at which the nightly run after its day would have adjusted it.
    """
    amounts = targets.groupBy("rec_id").agg(F.min("amount").alias("amount"), F.min("work_date").alias("work_date"))
    run_time = add_seconds(midnight(F.date_add("work_date", 1)), RUN_DELAY_SECONDS)
    values = adjustment_values(F.col("amount"), run_time, policy)
    patches = amounts.select("rec_id", *[value.alias(name) for name, value in values.items()])
    return update_by_key(ev, patches, on_days("UpdatedAt", first_day, last_day))


def restatement_report(ev: DataFrame, first_day, last_day, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employee, the stored and the recalculated ledgers of the rows ended in a period.

    ``ev`` is the table after ``adjust_period``.  Rows without an employee form
    one group.  ``n_incomplete`` counts rows that lack an input of a ledger.
    """
    staged = with_steps(ev.filter(on_days("UpdatedAt", first_day, last_day)), live_steps(policy))
    restated = {name: CALCULATOR_OUTPUTS[name] for name in (*PAYROLL, *BILLING)}
    incomplete = F.greatest(*[F.col(helper).isNull() for helper in restated.values()])
    sums = staged.groupBy(emp_key().alias("emp_key")).agg(
        F.min("emp_id").alias("emp_id"),
        _sum_both(*PAYROLL).alias("old_payroll_s"),
        _sum_both(*[restated[name] for name in PAYROLL]).alias("new_payroll_s"),
        _sum_both(*BILLING).alias("old_bill_s"),
        _sum_both(*[restated[name] for name in BILLING]).alias("new_bill_s"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(incomplete).alias("n_incomplete"),
    )
    return sums.select(
        "emp_id", "old_payroll_s", "new_payroll_s",
        (F.col("new_payroll_s") - F.col("old_payroll_s")).alias("payroll_change_s"),
        "old_bill_s", "new_bill_s", (F.col("new_bill_s") - F.col("old_bill_s")).alias("bill_change_s"),
        "n_events", "n_incomplete",
    )
