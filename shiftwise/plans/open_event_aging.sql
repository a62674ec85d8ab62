-- Age of every open event at 2025-04-27 15:00:00.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, emp_id, Event, CreatedAt,
       datediff('second', CreatedAt, TIMESTAMP '2025-04-27 15:00:00') AS age_s,
       CAST(datediff('day', CAST(CreatedAt AS DATE), DATE '2025-04-27') AS INTEGER) AS midnights
FROM ev WHERE UpdatedAt IS NULL
