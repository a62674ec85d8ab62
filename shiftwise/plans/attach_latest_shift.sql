-- Legacy break groups with the latest row named shift.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
b AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date,
             min(rec_id) AS break_id
      FROM ev WHERE coalesce(upper(Event) = 'BREAK', false) AND CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)),
s AS (SELECT upper(emp_id) AS k, CAST(UpdatedAt AS DATE) AS work_date, max(rec_id) AS shift_id
      FROM ev WHERE emp_id IS NOT NULL AND upper(Event) = 'SHIFT' AND CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
      GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE))
SELECT b.emp_id, b.work_date, b.break_id, s.shift_id
FROM b LEFT JOIN s ON s.k = b.k AND s.work_date = b.work_date
