-- Over six hours of shifts without a break of ten minutes.
WITH days AS (
  SELECT min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date,
         coalesce(sum(Event_Duration) FILTER (upper(Event_type) = 'SHIFT'), 0)::BIGINT AS shift_s,
         count(*) FILTER (upper(Event) = 'BREAK') AS n_breaks,
         greatest(0, coalesce(max(Event_Duration) FILTER (upper(Event) = 'BREAK'), 0)) AS longest_break_s
  FROM (SELECT DISTINCT * FROM clock_events)
  WHERE emp_id IS NOT NULL AND CAST(UpdatedAt AS DATE) BETWEEN '2025-03-01' AND '2025-04-30'
  GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)
)
SELECT * FROM days WHERE shift_s > 21600 AND longest_break_s < 600
