"""Fixed schemas of the time-clock tables.

The events table is flat: integers are widened to ``bigint`` and every time is
a naive wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_NTZ = T.TimestampNTZType()

# The 30 columns of the events table, in their stored order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("rec_id", _LONG),
    ("emp_id", _STR),
    ("CreatedAt", _NTZ),
    ("UpdatedAt", _NTZ),
    ("Event_type", _STR),
    ("Event", _STR),
    ("Event_start_time", _NTZ),
    ("Event_end_time", _NTZ),
    ("Event_Duration", _LONG),
    ("Scheduled_Duration", _LONG),
    ("Event_Status", _STR),
    ("Campaign_Name", _STR),
    ("Lob", _STR),
    ("Team", _STR),
    ("Site_Location", _STR),
    ("Billable", _STR),
    ("Payable", _STR),
    ("Ticket_ID", _STR),
    ("Role", _STR),
    ("Comment", _STR),
    ("Adjustment", _LONG),
    ("Adj_Type", _LONG),
    ("std_hours_duration", _LONG),
    ("graveyard_duration", _LONG),
    ("std_bill_dur", _LONG),
    ("grav_bill_duration", _LONG),
    ("std_payroll_dur", _LONG),
    ("grav_payroll_dur", _LONG),
    ("Adjuster", _STR),
    ("adj_time", _NTZ),
]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS: list[str] = [n for n, _ in EVENT_FIELDS]

# Columns written by the duration calculator.
BUCKET_COLUMNS = ["std_hours_duration", "graveyard_duration"]
LEDGER_COLUMNS = ["std_bill_dur", "grav_bill_duration", "std_payroll_dur", "grav_payroll_dur"]

EMPLOYEE_FIELDS: list[tuple[str, T.DataType]] = [
    ("EmpID", _STR),
    ("LOB", _STR),
    ("Team", _STR),
    ("Campaign", _STR),
    ("Location", _STR),
    ("Role", _STR),
]
EMPLOYEE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EMPLOYEE_FIELDS])
EMPLOYEE_COLUMNS: list[str] = [n for n, _ in EMPLOYEE_FIELDS]
EMPLOYEE_ATTRIBUTES = ["LOB", "Team", "Campaign", "Location", "Role"]

# Event column that receives each employee attribute when a shift is created,
# in the order (event column, employee column).
ATTRIBUTE_COPIES: list[tuple[str, str]] = [
    ("Campaign_Name", "Campaign"),
    ("Lob", "LOB"),
    ("Team", "Team"),
    ("Site_Location", "Location"),
    ("Role", "Role"),
]

CHANGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_id", _LONG),
    ("change_ts", _NTZ),
    ("ingested_at", _NTZ),
    ("op", _STR),
] + EVENT_FIELDS
CHANGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHANGE_FIELDS])
CHANGE_COLUMNS: list[str] = [n for n, _ in CHANGE_FIELDS]

ADJUSTMENT_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", _LONG),
    T.StructField("change_ts", _NTZ),
    T.StructField("rec_id", _LONG),
    T.StructField("changed_by", _STR),
    T.StructField("Adjustment", _LONG),
    T.StructField("Adj_Type", _LONG),
    T.StructField("Comment", _STR),
])


def schema_problems(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Differences between a file's schema and the expected one.

    Returns one message per missing column or column of another type; extra
    columns are allowed.  An empty list means the file can be loaded.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems
