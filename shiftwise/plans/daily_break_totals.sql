-- Legacy totals over break rows per employee and end date.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date, min(rec_id) AS break_id,
       CAST(sum(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS shift_s,
       CAST(sum(coalesce(Event_Duration, 0)) AS BIGINT) AS break_s
FROM ev WHERE coalesce(upper(Event) = 'BREAK', false) AND CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)
