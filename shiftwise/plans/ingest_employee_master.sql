-- The employee dimension: one row per id, case ignored.
WITH dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(EmpID)
            ORDER BY LOB ASC NULLS LAST, Team ASC NULLS LAST, Campaign ASC NULLS LAST,
                     Location ASC NULLS LAST, Role ASC NULLS LAST, EmpID ASC) AS rn
        FROM employee_master) WHERE rn = 1),
n AS (SELECT upper(EmpID) AS k, count(*) AS n_rows FROM employee_master GROUP BY 1)
SELECT d.EmpID, d.LOB, d.Team, d.Campaign, d.Location, d.Role, n.n_rows FROM dim d JOIN n ON n.k = upper(d.EmpID)
