-- The events table after the rollover of 2025-04-16 00:05:00.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(EmpID)
            ORDER BY LOB ASC NULLS LAST, Team ASC NULLS LAST, Campaign ASC NULLS LAST,
                     Location ASC NULLS LAST, Role ASC NULLS LAST, EmpID ASC) AS rn
        FROM employee_master) WHERE rn = 1),
closed AS (
    SELECT * REPLACE (
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN TIMESTAMP '2025-04-15 23:59:59' ELSE UpdatedAt END AS UpdatedAt,
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN TIMESTAMP '2025-04-15 23:59:59' ELSE Event_end_time END AS Event_end_time,
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN datediff('second', CreatedAt, TIMESTAMP '2025-04-15 23:59:59') ELSE Event_Duration END AS Event_Duration)
    FROM ev),
emps AS (SELECT upper(emp_id) AS k, min(emp_id) AS emp_id FROM ev WHERE (UpdatedAt IS NULL AND emp_id IS NOT NULL) GROUP BY 1),
new AS (
    SELECT (SELECT max(rec_id) FROM ev) + row_number() OVER (ORDER BY e.emp_id) AS rec_id,
           e.emp_id,
           TIMESTAMP '2025-04-16 00:00:01' AS CreatedAt, CAST(NULL AS TIMESTAMP) AS UpdatedAt,
           'shift' AS Event_type, 'shift' AS Event,
           TIMESTAMP '2025-04-16 00:00:01' AS Event_start_time, CAST(NULL AS TIMESTAMP) AS Event_end_time,
           CAST(NULL AS BIGINT) AS Event_Duration, CAST(510 AS BIGINT) AS Scheduled_Duration,
           CAST(NULL AS VARCHAR) AS Event_Status,
           coalesce(d.Campaign, 'NOT FOUND') AS Campaign_Name, coalesce(d.LOB, 'NOT FOUND') AS Lob,
           coalesce(d.Team, 'NOT FOUND') AS Team, coalesce(d.Location, 'NOT FOUND') AS Site_Location,
           'TRUE' AS Billable, 'TRUE' AS Payable, CAST(NULL AS VARCHAR) AS Ticket_ID,
           coalesce(d.Role, 'NOT FOUND') AS Role, 'shift splitter' AS Comment,
           CAST(NULL AS BIGINT) AS Adjustment, CAST(NULL AS BIGINT) AS Adj_Type,
           CAST(NULL AS BIGINT) AS std_hours_duration, CAST(NULL AS BIGINT) AS graveyard_duration,
           CAST(NULL AS BIGINT) AS std_bill_dur, CAST(NULL AS BIGINT) AS grav_bill_duration,
           CAST(NULL AS BIGINT) AS std_payroll_dur, CAST(NULL AS BIGINT) AS grav_payroll_dur,
           CAST(NULL AS VARCHAR) AS Adjuster, CAST(NULL AS TIMESTAMP) AS adj_time
    FROM emps e LEFT JOIN dim d ON upper(d.EmpID) = e.k)
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Event_type, Event, Event_start_time, Event_end_time, Event_Duration, Scheduled_Duration, Event_Status, Campaign_Name, Lob, Team, Site_Location, Billable, Payable, Ticket_ID, Role, Comment, Adjustment, Adj_Type, std_hours_duration, graveyard_duration, std_bill_dur, grav_bill_duration, std_payroll_dur, grav_payroll_dur, Adjuster, adj_time FROM closed UNION ALL SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Event_type, Event, Event_start_time, Event_end_time, Event_Duration, Scheduled_Duration, Event_Status, Campaign_Name, Lob, Team, Site_Location, Billable, Payable, Ticket_ID, Role, Comment, Adjustment, Adj_Type, std_hours_duration, graveyard_duration, std_bill_dur, grav_bill_duration, std_payroll_dur, grav_payroll_dur, Adjuster, adj_time FROM new
