-- Events the calculator processes at 2025-04-16 00:05:00.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT * FROM ev
WHERE UpdatedAt IS NOT NULL
  AND CreatedAt >= TIMESTAMP '2025-04-14 00:05:00' AND CreatedAt < TIMESTAMP '2025-04-15 00:05:00'
  AND (std_hours_duration IS NULL OR graveyard_duration IS NULL)
