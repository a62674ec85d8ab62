-- Events that ended on or after 2025-04-09 (run of 2025-04-16, seven days back).
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT * FROM ev WHERE CAST(UpdatedAt AS DATE) >= DATE '2025-04-09'
