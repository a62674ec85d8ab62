-- Event attributes that differ from the employee master.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(EmpID)
            ORDER BY LOB ASC NULLS LAST, Team ASC NULLS LAST, Campaign ASC NULLS LAST,
                     Location ASC NULLS LAST, Role ASC NULLS LAST, EmpID ASC) AS rn
        FROM employee_master) WHERE rn = 1),
j AS (SELECT ev.rec_id, ev.emp_id, ev.Campaign_Name, ev.Lob, ev.Team, ev.Site_Location, ev.Role,
             d.Campaign AS m_campaign, d.LOB AS m_lob, d.Team AS m_team, d.Location AS m_location, d.Role AS m_role
      FROM ev JOIN dim d ON upper(d.EmpID) = upper(ev.emp_id) WHERE ev.emp_id IS NOT NULL)
SELECT rec_id, emp_id, 'Campaign_Name' AS attribute, Campaign_Name AS event_value, m_campaign AS master_value
FROM j WHERE Campaign_Name IS DISTINCT FROM m_campaign
UNION ALL SELECT rec_id, emp_id, 'Lob', Lob, m_lob FROM j WHERE Lob IS DISTINCT FROM m_lob
UNION ALL SELECT rec_id, emp_id, 'Team', Team, m_team FROM j WHERE Team IS DISTINCT FROM m_team
UNION ALL SELECT rec_id, emp_id, 'Site_Location', Site_Location, m_location FROM j
          WHERE Site_Location IS DISTINCT FROM m_location
UNION ALL SELECT rec_id, emp_id, 'Role', Role, m_role FROM j WHERE Role IS DISTINCT FROM m_role
