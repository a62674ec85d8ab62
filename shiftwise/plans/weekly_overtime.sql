-- Payroll hours per employee and week above 40.
WITH ev AS (SELECT DISTINCT rec_id, emp_id, CreatedAt, std_payroll_dur, grav_payroll_dur FROM clock_events),
weeks AS (
    SELECT min(emp_id) AS emp_id, CAST(date_trunc('week', CreatedAt) AS DATE) AS week_start,
           CAST(sum(coalesce(std_payroll_dur, 0) + coalesce(grav_payroll_dur, 0)) AS BIGINT) AS payroll_s,
           count(*) FILTER (WHERE std_payroll_dur IS NULL OR grav_payroll_dur IS NULL) AS n_uncalculated
    FROM ev WHERE emp_id IS NOT NULL AND CreatedAt IS NOT NULL
    GROUP BY upper(emp_id), date_trunc('week', CreatedAt))
SELECT emp_id, week_start, payroll_s, payroll_s / 3600 - 40 AS overtime_h, n_uncalculated
FROM weeks WHERE payroll_s > 40 * 3600
