-- Flagged employees and deductions per day and tier.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
t AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date,
           CAST(sum(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS shift_s,
           CAST(sum(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS break_s,
           count(*) AS n_rows,
           max(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN rec_id END) AS shift_id,
           max(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN rec_id END) AS break_id FROM ev WHERE CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' AND emp_id IS NOT NULL GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)),
tiered AS (SELECT *, CASE WHEN shift_s > 36000 THEN 1 WHEN shift_s > 21600 AND shift_s < 36000 THEN 2
                WHEN shift_s < 21600 THEN 3 END AS tier FROM t),
allowed AS (SELECT *, CASE tier WHEN 1 THEN 1800 WHEN 2 THEN 1200 WHEN 3 THEN 600 END AS allowance_s FROM tiered)
SELECT work_date, CAST(tier AS INTEGER) AS tier, count(*) AS n_employees,
       CAST(sum(allowance_s - break_s) AS BIGINT) AS deduct_s, CAST(sum(break_s) AS BIGINT) AS break_s
FROM allowed WHERE break_s > allowance_s GROUP BY work_date, tier
