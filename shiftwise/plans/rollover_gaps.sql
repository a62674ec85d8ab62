-- Employees closed at midnight who have no event on the new day.
WITH ev AS (
    SELECT DISTINCT rec_id, emp_id, upper(emp_id) AS k, CreatedAt, UpdatedAt, Event_type
    FROM clock_events WHERE emp_id IS NOT NULL),
closed AS (
    SELECT k, CAST(UpdatedAt AS DATE) + 1 AS new_day, min(emp_id) AS emp_id, count(*) AS n_closed,
           count(*) FILTER (WHERE upper(Event_type) = 'SHIFT') AS n_shifts
    FROM ev WHERE CAST(UpdatedAt AS TIME) = TIME '23:59:59' GROUP BY ALL)
SELECT emp_id, new_day, n_closed, n_shifts FROM closed
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.k = closed.k AND CAST(ev.CreatedAt AS DATE) = closed.new_day)
