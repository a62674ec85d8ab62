-- Closed events that run past midnight unsplit.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, emp_id, Event, CreatedAt, UpdatedAt,
       CAST(datediff('day', CAST(CreatedAt AS DATE), CAST(UpdatedAt AS DATE)) AS INTEGER) AS midnights
FROM ev WHERE CAST(UpdatedAt AS DATE) > CAST(CreatedAt AS DATE)
