-- Event employee ids the master does not know.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT min(emp_id) AS emp_id, count(*) AS n_rows, min(CreatedAt) AS first_start, max(CreatedAt) AS last_start
FROM ev WHERE emp_id IS NOT NULL
  AND upper(emp_id) NOT IN (SELECT upper(EmpID) FROM employee_master)
GROUP BY upper(emp_id)
