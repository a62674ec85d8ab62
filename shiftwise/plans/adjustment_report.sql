-- Rows the break adjuster modifies per day, with the day's flagged count.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
t AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id, CAST(UpdatedAt AS DATE) AS work_date,
           CAST(sum(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS shift_s,
           CAST(sum(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS break_s,
           count(*) AS n_rows,
           max(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN rec_id END) AS shift_id,
           max(CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN rec_id END) AS break_id FROM ev WHERE CAST(UpdatedAt AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' AND emp_id IS NOT NULL GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)),
tiered AS (SELECT *, CASE WHEN shift_s > 36000 THEN 1 WHEN shift_s > 21600 AND shift_s < 36000 THEN 2
                WHEN shift_s < 21600 THEN 3 END AS tier FROM t),
allowed AS (SELECT *, CASE tier WHEN 1 THEN 1800 WHEN 2 THEN 1200 WHEN 3 THEN 600 END AS allowance_s FROM tiered),
flagged AS (SELECT * FROM allowed WHERE break_s > allowance_s),
per_day AS (SELECT work_date, count(*) AS employees_flagged FROM flagged GROUP BY work_date),
targets AS (
    SELECT work_date, tier, emp_id, shift_id AS rec_id, 'shift' AS target, allowance_s - break_s AS amount,
           shift_id IS NULL AS missing_shift FROM flagged WHERE shift_id IS NOT NULL
    UNION ALL
    SELECT work_date, tier, emp_id, break_id, 'break', allowance_s - break_s, shift_id IS NULL
    FROM flagged WHERE break_id IS NOT NULL)
SELECT t.work_date, CAST(t.tier AS INTEGER) AS tier, t.emp_id, t.rec_id, t.target,
       CAST(t.amount AS BIGINT) AS amount, t.missing_shift, p.employees_flagged
FROM targets t JOIN per_day p USING (work_date)
