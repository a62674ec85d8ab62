-- The events table with events open for over 14 hours closed at the export time.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
t AS (SELECT *, UpdatedAt IS NULL AND CreatedAt < TIMESTAMP '2025-04-27 15:00:00' - INTERVAL 50400 SECOND AS late FROM ev)
SELECT * EXCLUDE (late) REPLACE (
    CASE WHEN late THEN TIMESTAMP '2025-04-27 15:00:00' ELSE UpdatedAt END AS UpdatedAt,
    CASE WHEN late THEN TIMESTAMP '2025-04-27 15:00:00' ELSE Event_end_time END AS Event_end_time,
    CASE WHEN late THEN datediff('second', CreatedAt, TIMESTAMP '2025-04-27 15:00:00') ELSE Event_Duration END AS Event_Duration,
    CASE WHEN late THEN 'closed by Machete' ELSE Comment END AS Comment)
FROM t
