-- Employees with open events and their counts.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, count(*) AS n_open FROM ev WHERE UpdatedAt IS NULL GROUP BY upper(emp_id)
