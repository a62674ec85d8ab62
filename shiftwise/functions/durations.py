"""Standard / graveyard buckets and signed ledgers as column expressions.

Two calculators exist.  The live one splits the stored ``Event_Duration`` by
its overlap with the standard window of the start date; the legacy one derives
both buckets from the start and end hours.  Both are pure projections, so a
calculation over any number of rows needs no shuffle.

The rules are expressed as ordered *steps*: each step adds one helper column
that later steps reference by name.  Nesting the whole rule in one expression
would repeat the overlap computation in every branch and grow the generated
code past the JVM's method size limit; steps keep every expression small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.columns import flag_is, hours_after_midnight, midnight, seconds_between
from shiftwise.policy import DEFAULT_POLICY, Policy

Steps = list[tuple[str, Column]]


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _null() -> Column:
    return F.lit(None).cast("bigint")


# Names of the helper columns added by the steps.
OVERLAP = "_sw_overlap"
STD = "_sw_std"
GRV = "_sw_grv"
ADJ_STD = "_sw_adj_std"
ADJ_GRV = "_sw_adj_grv"



def with_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add each step's column in order."""
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_sw_")])


def standard_overlap(policy: Policy = DEFAULT_POLICY) -> Column:
    """Signed seconds from max(start, window start) to min(end, window end).

    The window is the standard period of the start date.  The value is
    negative when the event and the window are disjoint or the event is
    inverted, and NULL when either end is NULL (``greatest``/``least`` would
    otherwise skip the NULL).
    """
    start, end = F.col("CreatedAt"), F.col("UpdatedAt")
    win_start = hours_after_midnight(start, policy.standard_start_hour)
    win_end = hours_after_midnight(start, policy.standard_end_hour)
    overlap = seconds_between(F.greatest(start, win_start), F.least(end, win_end))
    return F.when(start.isNotNull() & end.isNotNull(), overlap)


def live_bucket_steps(policy: Policy = DEFAULT_POLICY) -> Steps:
    """(standard, graveyard) seconds of the live calculator into STD / GRV.

    First match wins: NULL duration -> (0, NULL); no overlap -> (0, d);
    a one-second remainder moves to standard -> (d, 0); else (o, d - o).
    The two always add up to the duration when it is known.
    """
    d, o = F.col("Event_Duration"), F.col(OVERLAP)
    std = F.when(d.isNull() | (o < 0), _zero()).when(d - o == 1, d).otherwise(o)
    grv = F.when(d.isNull(), _null()).when(o < 0, d).when(d - o == 1, _zero()).otherwise(d - o)
    return [(OVERLAP, standard_overlap(policy)), (STD, std), (GRV, grv)]


def _adjusted(bucket: str, adj_type: int) -> Column:
    b, adj = F.col(bucket), F.col("Adjustment")
    moved = F.when(b > 0, b + adj).otherwise(b - adj)
    return F.when(F.col("Adj_Type") == adj_type, moved).otherwise(b)


def adjustment_steps() -> Steps:
    """Apply ``Adjustment`` to the bucket named by ``Adj_Type`` (0 standard,
    1 graveyard): b + a when b > 0, else b - a.  No floor at zero; other
    types change nothing; a NULL adjustment makes the named bucket NULL."""
    return [(ADJ_STD, _adjusted(STD, 0)), (ADJ_GRV, _adjusted(GRV, 1))]


def live_ledger_steps() -> Steps:
    """Signed billing and payroll seconds of the live calculator.

    A ledger is its adjusted bucket when the flag upper-cases to 'TRUE' and
    the negation otherwise.  NULL ``Billable``, or type 0/1 with a NULL
    adjustment, leaves all four NULL; NULL ``Payable`` leaves payroll NULL;
    a NULL graveyard bucket leaves its two ledgers NULL.
    """
    missing_adj = F.coalesce(F.col("Adj_Type").isin(0, 1), F.lit(False)) & F.col("Adjustment").isNull()
    bill_ok = F.col("Billable").isNotNull() & ~missing_adj
    pay_ok = bill_ok & F.col("Payable").isNotNull()
    bill_sign = F.when(flag_is("Billable", "TRUE"), F.lit(1)).otherwise(F.lit(-1))
    pay_sign = F.when(flag_is("Payable", "TRUE"), F.lit(1)).otherwise(F.lit(-1))
    a_std, a_grv = F.col(ADJ_STD), F.col(ADJ_GRV)
    return [
        ("_sw_std_bill", F.when(bill_ok, a_std * bill_sign)),
        ("_sw_grav_bill", F.when(bill_ok, a_grv * bill_sign)),
        ("_sw_std_pay", F.when(pay_ok, a_std * pay_sign)),
        ("_sw_grav_pay", F.when(pay_ok, a_grv * pay_sign)),
    ]


def live_steps(policy: Policy = DEFAULT_POLICY) -> Steps:
    """Every step of the live calculator."""
    return live_bucket_steps(policy) + adjustment_steps() + live_ledger_steps()


# The six calculator outputs and the helper column that holds each.
CALCULATOR_OUTPUTS = {
    "std_hours_duration": STD,
    "graveyard_duration": GRV,
    "std_bill_dur": "_sw_std_bill",
    "grav_bill_duration": "_sw_grav_bill",
    "std_payroll_dur": "_sw_std_pay",
    "grav_payroll_dur": "_sw_grav_pay",
}


def _valid(v: Column, policy: Policy) -> Column:
    return F.when(~v.between(0, policy.legacy_max_seconds), _zero()).otherwise(v)


def legacy_bucket_steps(policy: Policy = DEFAULT_POLICY) -> Steps:
    """(standard, graveyard) seconds of the legacy calculator into STD / GRV.

    Start C and end U are *day* when their hour is within the standard
    window, *night* otherwise; Dc and Du are their midnights.  The four
    combinations give fixed formulas; a result outside [0, 14 h] becomes 0.
    ``Event_Duration`` is not used; without a start or an end the result is NULL.
    """
    c, u = F.col("CreatedAt"), F.col("UpdatedAt")
    lo, hi = policy.standard_start_hour, policy.standard_end_hour
    c_day, u_day = F.col("_sw_c_day"), F.col("_sw_u_day")
    dc_lo, dc_hi = hours_after_midnight(c, lo), hours_after_midnight(c, hi)
    du_lo, du_hi = hours_after_midnight(u, lo), hours_after_midnight(u, hi)
    std = (
        F.when(c_day & u_day, seconds_between(c, u))
        .when(c_day, seconds_between(c, du_hi))
        .when(u_day, seconds_between(dc_lo, u))
        .otherwise(seconds_between(midnight(c), midnight(u)))
    )
    grv = (
        F.when(c_day & u_day, seconds_between(dc_hi, du_lo))
        .when(c_day, seconds_between(dc_hi, u))
        .when(u_day, seconds_between(c, du_hi))
        .otherwise(seconds_between(c, u))
    )
    return [
        ("_sw_c_day", F.hour(c).between(lo, hi - 1)),
        ("_sw_u_day", F.hour(u).between(lo, hi - 1)),
        ("_sw_raw_std", std),
        ("_sw_raw_grv", grv),
        (STD, _valid(F.col("_sw_raw_std"), policy)),
        (GRV, _valid(F.col("_sw_raw_grv"), policy)),
    ]


def _legacy_ledger(bucket: str, flag: str, adj_type: int) -> Column:
    b = F.col(bucket)
    signed = F.when(flag_is(flag, "FALSE"), -b).otherwise(b)
    adj = F.col("Adjustment")
    moved = F.when(signed < 0, signed - adj).otherwise(signed + adj)
    return F.when(F.col("Adj_Type") == adj_type, moved).otherwise(signed)


def legacy_ledger_steps() -> Steps:
    """Signed ledgers of the legacy calculator: the bucket is negated only
    when its flag upper-cases to 'FALSE' (NULL flags keep the sign), then the
    adjustment is added away from zero to the ledger named by ``Adj_Type``
    (a NULL adjustment makes that ledger NULL)."""
    return [
        ("_sw_std_bill", _legacy_ledger(STD, "Billable", 0)),
        ("_sw_grav_bill", _legacy_ledger(GRV, "Billable", 1)),
        ("_sw_std_pay", _legacy_ledger(STD, "Payable", 0)),
        ("_sw_grav_pay", _legacy_ledger(GRV, "Payable", 1)),
    ]


def legacy_steps(policy: Policy = DEFAULT_POLICY) -> Steps:
    """Every step of the legacy calculator."""
    return legacy_bucket_steps(policy) + legacy_ledger_steps()
