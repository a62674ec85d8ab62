-- Master ids listed more than once, and their distinct versions.
SELECT min(EmpID) AS EmpID, count(*) AS n_rows,
       count(DISTINCT struct_pack(a := LOB, b := Team, c := Campaign, d := Location, e := Role)) AS n_versions
FROM employee_master GROUP BY upper(EmpID) HAVING count(*) >= 2
