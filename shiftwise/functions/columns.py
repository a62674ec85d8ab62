"""Keys, flags and wall-clock arithmetic as Spark column expressions.

The clock application compares text without regard to case, so every test of
a type, event name, flag or employee id goes through ``upper``; stored values
are never rewritten.  Times are naive ``timestamp_ntz`` values: arithmetic
stays in that type so that no time-zone shift can creep in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def emp_key(c: ColumnOrName = "emp_id") -> Column:
    """Grouping and join key of an employee id: the id upper-cased."""
    return F.upper(_col(c))


def is_shift(c: ColumnOrName = "Event_type") -> Column:
    """True for shift rows (``Event_type`` is 'shift' in any case); never NULL."""
    return F.coalesce(F.upper(_col(c)) == F.lit("SHIFT"), F.lit(False))


def is_break(c: ColumnOrName = "Event") -> Column:
    """True for break rows (``Event`` is 'break' in any case); never NULL."""
    return F.coalesce(F.upper(_col(c)) == F.lit("BREAK"), F.lit(False))


def flag_is(c: ColumnOrName, value: str) -> Column:
    """Case-insensitive, untrimmed comparison of a text flag; NULL stays NULL."""
    return F.upper(_col(c)) == F.lit(value.upper())


def midnight(c: ColumnOrName) -> Column:
    """Start of the day of a wall-clock time, as ``timestamp_ntz``."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def add_seconds(c: ColumnOrName, seconds: int | Column) -> Column:
    """Wall-clock time plus a number of seconds (may be negative)."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return _col(c) + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def hours_after_midnight(c: ColumnOrName, hours: int) -> Column:
    """The given hour of the day of a wall-clock time."""
    return add_seconds(midnight(c), hours * 3600)


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    gap = _col(end) - _col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return days * 86_400 + hours * 3600 + minutes * 60 + seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole seconds from ``start`` to ``end``, truncated toward zero, by
    the wall clock: no session time zone, and so no summer time, is involved."""
    return _exact_seconds(start, end).cast("bigint")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed microseconds from ``start`` to ``end``, by the wall clock."""
    return (_exact_seconds(start, end) * 1_000_000).cast("bigint")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or an ISO string."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A ``date`` literal from a ``date``/``datetime`` or an ISO string."""
    if hasattr(value, "date") and callable(value.date):
        value = value.date()
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")


def on_days(c: ColumnOrName, first_day, last_day=None) -> Column:
    """``date(c)`` within [first_day, last_day], written as a half-open range
    on the timestamp itself so that Parquet min/max statistics can skip row
    groups; NULL times never match."""
    last_day = first_day if last_day is None else last_day
    start = date_literal(first_day).cast("timestamp_ntz")
    stop = F.date_add(date_literal(last_day), 1).cast("timestamp_ntz")
    return (_col(c) >= start) & (_col(c) < stop)


def since_day(c: ColumnOrName, first_day) -> Column:
    """``date(c) >= first_day``, as a range on the timestamp."""
    return _col(c) >= date_literal(first_day).cast("timestamp_ntz")
