-- The events table with the change log merged in.
WITH ch AS (SELECT DISTINCT * FROM clock_event_changes),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY change_id DESC) AS rn FROM ch) WHERE rn = 1),
ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Event_type, Event, Event_start_time, Event_end_time, Event_Duration, Scheduled_Duration, Event_Status, Campaign_Name, Lob, Team, Site_Location, Billable, Payable, Ticket_ID, Role, Comment, Adjustment, Adj_Type, std_hours_duration, graveyard_duration, std_bill_dur, grav_bill_duration, std_payroll_dur, grav_payroll_dur, Adjuster, adj_time FROM ev WHERE rec_id NOT IN (SELECT rec_id FROM latest)
UNION ALL
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Event_type, Event, Event_start_time, Event_end_time, Event_Duration, Scheduled_Duration, Event_Status, Campaign_Name, Lob, Team, Site_Location, Billable, Payable, Ticket_ID, Role, Comment, Adjustment, Adj_Type, std_hours_duration, graveyard_duration, std_bill_dur, grav_bill_duration, std_payroll_dur, grav_payroll_dur, Adjuster, adj_time FROM latest WHERE op <> 'delete'
