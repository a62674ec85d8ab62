-- Events that ended on 2025-04-15.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT * FROM ev WHERE CAST(UpdatedAt AS DATE) = DATE '2025-04-15'
