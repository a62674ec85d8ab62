-- The events table after the legacy seven-day break adjustment of 2025-04-16.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
g AS (SELECT upper(emp_id) AS k, CAST(UpdatedAt AS DATE) AS work_date, min(rec_id) AS break_id,
             CAST(sum(CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN coalesce(Event_Duration, 0) ELSE 0 END) AS BIGINT) AS shift_s,
             CAST(sum(coalesce(Event_Duration, 0)) AS BIGINT) AS break_s
      FROM ev WHERE coalesce(upper(Event) = 'BREAK', false) AND CAST(UpdatedAt AS DATE) >= DATE '2025-04-09'
      GROUP BY upper(emp_id), CAST(UpdatedAt AS DATE)),
tiered AS (SELECT *, CASE WHEN shift_s > 36000 THEN 1 WHEN shift_s > 21600 AND shift_s < 36000 THEN 2
                WHEN shift_s < 21600 THEN 3 END AS tier FROM g),
allowed AS (SELECT *, CASE tier WHEN 1 THEN 1800 WHEN 2 THEN 1200 WHEN 3 THEN 600 END AS allowance_s FROM tiered),
flagged AS (SELECT * FROM allowed WHERE break_s > allowance_s),
s AS (SELECT upper(emp_id) AS k, CAST(UpdatedAt AS DATE) AS work_date, max(rec_id) AS shift_id
      FROM ev WHERE emp_id IS NOT NULL AND upper(Event) = 'SHIFT' AND CAST(UpdatedAt AS DATE) >= DATE '2025-04-09'
      GROUP BY 1, 2),
targets AS (
    SELECT break_id AS rec_id, allowance_s - break_s AS amount FROM flagged
    UNION
    SELECT s.shift_id, f.allowance_s - f.break_s FROM flagged f JOIN s ON s.k = f.k AND s.work_date = f.work_date)
SELECT ev.rec_id,
       ev.emp_id,
       ev.CreatedAt,
       ev.UpdatedAt,
       ev.Event_type,
       ev.Event,
       ev.Event_start_time,
       ev.Event_end_time,
       ev.Event_Duration,
       ev.Scheduled_Duration,
       ev.Event_Status,
       ev.Campaign_Name,
       ev.Lob,
       ev.Team,
       ev.Site_Location,
       ev.Billable,
       ev.Payable,
       ev.Ticket_ID,
       ev.Role,
       CASE WHEN t.rec_id IS NOT NULL THEN 'Excess Break' ELSE ev.Comment END AS Comment,
       CASE WHEN t.rec_id IS NOT NULL THEN CAST(t.amount AS BIGINT) ELSE ev.Adjustment END AS Adjustment,
       CASE WHEN t.rec_id IS NOT NULL THEN CAST(0 AS BIGINT) ELSE ev.Adj_Type END AS Adj_Type,
       ev.std_hours_duration,
       ev.graveyard_duration,
       ev.std_bill_dur,
       ev.grav_bill_duration,
       ev.std_payroll_dur,
       ev.grav_payroll_dur,
       CASE WHEN t.rec_id IS NOT NULL THEN 'Auto-Adjuster' ELSE ev.Adjuster END AS Adjuster,
       CASE WHEN t.rec_id IS NOT NULL THEN TIMESTAMP '2025-04-16 00:05:00' ELSE ev.adj_time END AS adj_time
FROM ev LEFT JOIN targets t ON t.rec_id = ev.rec_id
