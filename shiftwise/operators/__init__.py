"""DataFrame -> DataFrame operators of the time clock.

``selection`` row selections and audits, ``updates`` keyed and predicate
updates and id numbering, ``breaks`` daily totals and break adjustments,
``durations`` the calculators, ``rollover`` the midnight rollover,
``employees`` the employee dimension and checks against it, ``reports``
ledger and approximate summaries, ``intervals`` per-employee interval
analytics, ``staffing`` forecasts and rolling head counts,
``changes`` the change log and value audits.
"""
