-- The events table with open events closed at 2025-04-15 23:59:59.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
closed AS (
    SELECT * REPLACE (
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN TIMESTAMP '2025-04-15 23:59:59' ELSE UpdatedAt END AS UpdatedAt,
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN TIMESTAMP '2025-04-15 23:59:59' ELSE Event_end_time END AS Event_end_time,
        CASE WHEN (UpdatedAt IS NULL AND emp_id IS NOT NULL) THEN datediff('second', CreatedAt, TIMESTAMP '2025-04-15 23:59:59') ELSE Event_Duration END AS Event_Duration)
    FROM ev)
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Event_type, Event, Event_start_time, Event_end_time, Event_Duration, Scheduled_Duration, Event_Status, Campaign_Name, Lob, Team, Site_Location, Billable, Payable, Ticket_ID, Role, Comment, Adjustment, Adj_Type, std_hours_duration, graveyard_duration, std_bill_dur, grav_bill_duration, std_payroll_dur, grav_payroll_dur, Adjuster, adj_time FROM closed
