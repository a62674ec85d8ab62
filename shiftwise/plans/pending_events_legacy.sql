-- Events the legacy calculator processes on 2025-04-16.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT * FROM ev WHERE std_hours_duration IS NULL AND CAST(CreatedAt AS DATE) >= DATE '2025-04-14'
