-- Stored ledgers per employee and start date.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, CAST(CreatedAt AS DATE) AS work_date,
       CAST(sum(coalesce(std_bill_dur, 0)) AS BIGINT) AS std_bill_s,
       CAST(sum(coalesce(grav_bill_duration, 0)) AS BIGINT) AS grav_bill_s,
       CAST(sum(coalesce(std_payroll_dur, 0)) AS BIGINT) AS std_payroll_s,
       CAST(sum(coalesce(grav_payroll_dur, 0)) AS BIGINT) AS grav_payroll_s,
       count(*) AS n_events,
       CAST(sum(CASE WHEN std_bill_dur IS NULL OR grav_bill_duration IS NULL OR std_payroll_dur IS NULL
                          OR grav_payroll_dur IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_uncalculated
FROM ev WHERE emp_id IS NOT NULL AND CreatedAt IS NOT NULL
GROUP BY upper(emp_id), CAST(CreatedAt AS DATE)
