-- Open events of known employees.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT * FROM ev WHERE UpdatedAt IS NULL AND emp_id IS NOT NULL
