-- The loaded events table: one row per id with a start time, plus its start date.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT *, CAST(CreatedAt AS DATE) AS start_date FROM ev WHERE CreatedAt IS NOT NULL
