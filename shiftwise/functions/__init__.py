"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shiftwise.functions.columns import (
    add_seconds,
    date_literal,
    emp_key,
    flag_is,
    hours_after_midnight,
    is_break,
    is_shift,
    midnight,
    ntz_literal,
    on_days,
    seconds_between,
    since_day,
)

__all__ = [
    "add_seconds",
    "date_literal",
    "emp_key",
    "flag_is",
    "hours_after_midnight",
    "is_break",
    "is_shift",
    "midnight",
    "ntz_literal",
    "on_days",
    "seconds_between",
    "since_day",
]
