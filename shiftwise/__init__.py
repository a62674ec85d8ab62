"""shiftwise: time-clock processing on Spark.

Employee clock events (shifts, breaks and other activities) are processed as
plain DataFrame transformations:

* ``sources``    read and check the events table, the employee master and the
                 change log (Parquet or JDBC).
* ``functions``  column expressions shared by every job: case-insensitive keys
                 and flags, wall-clock arithmetic, bucket and ledger rules.
* ``operators``  DataFrame -> DataFrame building blocks: selections, keyed
                 updates, break totals, duration buckets, rollover, reports.
* ``plans``      the jobs a data team schedules: ingestion, the nightly run,
                 backfills, audits and analytics over a table folder.
* ``streaming``  Structured Streaming versions of the merge and totals jobs.

Every operator is lazy; nothing is collected to the driver.
"""

from shiftwise.policy import Policy

__all__ = ["Policy"]
