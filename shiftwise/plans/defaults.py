"""Default parameters of the scheduled jobs when a caller passes none.

They describe one reporting snapshot: the nightly run of 2025-04-16 at
00:05, the two months around it for range reports, and the export time of
the events table for ages of open events.
"""

AS_OF = "2025-04-16 00:05:00"
DAY = "2025-04-15"
FIRST_DAY = "2025-03-01"
LAST_DAY = "2025-04-30"
EXPORT_TIME = "2025-04-27 15:00:00"
BACKFILL_FIRST_DAY = "2025-04-01"
BACKFILL_LAST_DAY = "2025-04-07"
LOOKBACK_DAYS = 7
MAX_LAG_SECONDS = 3600
PERIOD_FIRST_DAY = "2025-04-01"
PERIOD_LAST_DAY = "2025-04-15"
FORECAST_FIRST_DAY = "2025-04-14"
