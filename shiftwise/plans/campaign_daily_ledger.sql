-- Billing and payroll seconds per campaign, line, site and start date.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT Campaign_Name, Lob, Site_Location, CAST(CreatedAt AS DATE) AS work_date,
       CAST(sum(coalesce(std_bill_dur, 0) + coalesce(grav_bill_duration, 0)) AS BIGINT) AS bill_s,
       CAST(sum(coalesce(std_payroll_dur, 0) + coalesce(grav_payroll_dur, 0)) AS BIGINT) AS payroll_s,
       count(*) AS n_events, count(DISTINCT upper(emp_id)) AS n_employees
FROM ev WHERE CreatedAt IS NOT NULL
GROUP BY Campaign_Name, Lob, Site_Location, CAST(CreatedAt AS DATE)
