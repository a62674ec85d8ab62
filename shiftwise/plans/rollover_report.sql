-- Employees the rollover acts on, with their master status.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
o AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id, count(*) AS n_open
      FROM ev WHERE UpdatedAt IS NULL GROUP BY upper(emp_id)),
known AS (SELECT DISTINCT upper(EmpID) AS k FROM employee_master)
SELECT o.emp_id,
       CASE WHEN o.k IS NULL THEN 'null_employee' WHEN known.k IS NULL THEN 'unknown_employee' ELSE 'ok' END AS status,
       o.n_open
FROM o LEFT JOIN known ON known.k = o.k
