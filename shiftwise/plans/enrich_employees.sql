-- Master attributes of every employee seen in the events.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(EmpID)
            ORDER BY LOB ASC NULLS LAST, Team ASC NULLS LAST, Campaign ASC NULLS LAST,
                     Location ASC NULLS LAST, Role ASC NULLS LAST, EmpID ASC) AS rn
        FROM employee_master) WHERE rn = 1),
e AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id FROM ev WHERE emp_id IS NOT NULL GROUP BY 1)
SELECT e.emp_id, coalesce(d.LOB, 'NOT FOUND') AS LOB, coalesce(d.Team, 'NOT FOUND') AS Team,
       coalesce(d.Campaign, 'NOT FOUND') AS Campaign, coalesce(d.Location, 'NOT FOUND') AS Location,
       coalesce(d.Role, 'NOT FOUND') AS Role, d.EmpID IS NOT NULL AS found
FROM e LEFT JOIN dim d ON upper(d.EmpID) = e.k
