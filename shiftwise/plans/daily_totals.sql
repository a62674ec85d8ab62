-- Shift and break seconds per employee and end date.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT emp_id, work_date, shift_s, break_s, n_rows FROM (
    SELECT upper(emp_id) AS k, min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date,
           CAST(sum(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS shift_s,
           CAST(sum(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS break_s,
           count(*) AS n_rows,
           max(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN rec_id END) AS shift_id,
           max(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN rec_id END) AS break_id
    FROM ev WHERE CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE))
