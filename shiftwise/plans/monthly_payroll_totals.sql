-- Payroll seconds per employee and month of the event start.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, CAST(date_trunc('month', CreatedAt) AS DATE) AS month,
       CAST(sum(coalesce(std_payroll_dur, 0)) AS BIGINT) AS std_payroll_s,
       CAST(sum(coalesce(grav_payroll_dur, 0)) AS BIGINT) AS grav_payroll_s,
       CAST(sum(coalesce(std_payroll_dur, 0)) + sum(coalesce(grav_payroll_dur, 0)) AS BIGINT) AS payroll_s,
       CAST(sum(CASE WHEN std_payroll_dur IS NULL OR grav_payroll_dur IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_uncalculated
FROM ev WHERE emp_id IS NOT NULL AND CreatedAt IS NOT NULL
GROUP BY upper(emp_id), date_trunc('month', CreatedAt)
