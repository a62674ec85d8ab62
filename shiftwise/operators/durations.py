"""Duration calculators: buckets, adjustments and signed ledgers.

Both calculators are projections guarded by a row filter: no shuffle, no
Python worker, one whole-stage-codegen span per partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, date_literal, ntz_literal
from shiftwise.functions.durations import (
    ADJ_GRV,
    ADJ_STD,
    CALCULATOR_OUTPUTS,
    GRV,
    STD,
    adjustment_steps,
    drop_helpers,
    legacy_bucket_steps,
    legacy_steps,
    live_bucket_steps,
    live_steps,
    with_steps,
)
from shiftwise.operators.breaks import run_date
from shiftwise.operators.updates import update_where
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schema import LEDGER_COLUMNS

def _closed() -> Column:
    return F.col("UpdatedAt").isNotNull()


def pending_condition(as_of, policy: Policy = DEFAULT_POLICY) -> Column:
    """Closed rows that started in [as_of - 48 h, as_of - 24 h) and still
    lack a standard or graveyard bucket."""
    start = F.col("CreatedAt")
    now = ntz_literal(as_of)
    return (
        _closed()
        & (start >= add_seconds(now, -policy.settle_max_hours * 3600))
        & (start < add_seconds(now, -policy.settle_min_hours * 3600))
        & (F.col("std_hours_duration").isNull() | F.col("graveyard_duration").isNull())
    )


def pending_events(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events the calculator would process at ``as_of``."""
    return ev.filter(pending_condition(as_of, policy))


def legacy_pending_condition(as_of, days: int = 2) -> Column:
    """Rows without a standard bucket that started on or after the run's
    date minus ``days`` calendar days; open rows included."""
    first = run_date(as_of) - _dt.timedelta(days=days)
    return F.col("std_hours_duration").isNull() & (
        F.col("CreatedAt") >= date_literal(first).cast("timestamp_ntz")
    )


def pending_events_legacy(ev: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Events the legacy calculator would process at ``as_of``."""
    return ev.filter(legacy_pending_condition(as_of, days))


def split_durations(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Standard and graveyard seconds of each closed event: rec_id, std_s, grave_s."""
    staged = with_steps(ev.filter(_closed()), live_bucket_steps(policy))
    return staged.select("rec_id", F.col(STD).alias("std_s"), F.col(GRV).alias("grave_s"))


def apply_adjustments(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Buckets after the adjustment of each closed event: rec_id, adj_std_s, adj_grave_s."""
    staged = with_steps(ev.filter(_closed()), live_bucket_steps(policy) + adjustment_steps())
    return staged.select("rec_id", F.col(ADJ_STD).alias("adj_std_s"), F.col(ADJ_GRV).alias("adj_grave_s"))


def _ledgers(staged: DataFrame) -> DataFrame:
    return staged.select(
        "rec_id", *[F.col(CALCULATOR_OUTPUTS[n]).alias(n) for n in LEDGER_COLUMNS]
    )


def billing_payroll(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Signed billing and payroll seconds of each closed event."""
    return _ledgers(with_steps(ev.filter(_closed()), live_steps(policy)))


def recalculate(ev: DataFrame, cond: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole table with buckets and ledgers refilled on the rows of ``cond``."""
    return _calculate(ev, cond, live_steps(policy))


def _calculate(ev: DataFrame, cond: Column, steps) -> DataFrame:
    staged = with_steps(ev, steps)
    values = {out: F.col(helper) for out, helper in CALCULATOR_OUTPUTS.items()}
    return drop_helpers(update_where(staged, cond, values))


def calculate_durations(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole table with buckets and ledgers filled on pending rows.

    Every other row is unchanged.  A row with a missing input still gets
    its buckets; the ledgers that depend on the missing input stay NULL
    (``calculation_report`` names the reason).
    """
    return _calculate(ev, pending_condition(as_of, policy), live_steps(policy))


def calculation_report(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Status of every pending row, naming the first missing input."""
    status = (
        F.when(F.col("Event_Duration").isNull(), "null_duration")
        .when(F.col("Adj_Type").isin(0, 1) & F.col("Adjustment").isNull(), "null_adjustment")
        .when(F.col("Billable").isNull(), "null_billable")
        .when(F.col("Payable").isNull(), "null_payable")
        .otherwise("ok")
    )
    return pending_events(ev, as_of, policy).select("rec_id", status.alias("status"))


def split_durations_legacy(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Legacy standard and graveyard seconds of every event (NULL when open)."""
    staged = with_steps(ev, legacy_bucket_steps(policy))
    return staged.select("rec_id", F.col(STD).alias("std_s"), F.col(GRV).alias("grave_s"))


def billing_payroll_legacy(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Legacy signed ledgers of every event: sign first, then adjust."""
    return _ledgers(with_steps(ev, legacy_steps(policy)))


def calculate_durations_legacy(ev: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole table with the legacy calculator applied to its scope."""
    return _calculate(ev, legacy_pending_condition(as_of), legacy_steps(policy))


def stored_bucket_drift(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Closed events whose stored buckets differ from what the live rules
    give today (for example buckets written by an older, minute-rounding
    calculator): rec_id, emp_id, stored and computed buckets, and the
    differences.  Rows with no stored bucket are left out."""
    stored_std, stored_grv = F.col("std_hours_duration"), F.col("graveyard_duration")
    staged = with_steps(
        ev.filter(_closed() & (stored_std.isNotNull() | stored_grv.isNotNull())),
        live_bucket_steps(policy),
    )
    return staged.select(
        "rec_id", "emp_id",
        stored_std.alias("stored_std_s"), stored_grv.alias("stored_grave_s"),
        F.col(STD).alias("std_s"), F.col(GRV).alias("grave_s"),
        (stored_std - F.col(STD)).alias("std_diff_s"),
        (stored_grv - F.col(GRV)).alias("grave_diff_s"),
    ).filter(
        ~F.col("stored_std_s").eqNullSafe(F.col("std_s"))
        | ~F.col("stored_grave_s").eqNullSafe(F.col("grave_s"))
    )


def stored_ledger_drift(ev: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored billing and payroll ledgers that differ from a fresh live
    calculation of the same closed event, one row per (rec_id, ledger):
    rec_id, emp_id, ledger, stored_s, computed_s.  Ledgers never stored are
    left out."""
    staged = with_steps(ev.filter(_closed()), live_steps(policy))
    pairs = F.array(*[
        F.struct(F.lit(name).alias("ledger"), F.col(name).alias("stored_s"),
                 F.col(CALCULATOR_OUTPUTS[name]).alias("computed_s"))
        for name in LEDGER_COLUMNS
    ])
    return (
        staged.select("rec_id", "emp_id", F.explode(F.filter(
            pairs, lambda p: p["stored_s"].isNotNull() & ~p["stored_s"].eqNullSafe(p["computed_s"]))).alias("p"))
        .select("rec_id", "emp_id", "p.ledger", "p.stored_s", "p.computed_s")
    )
