-- Highest-id break per employee-day.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date, max(rec_id) AS rec_id
FROM ev WHERE emp_id IS NOT NULL AND coalesce(upper(Event) = 'BREAK', false) AND CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)
