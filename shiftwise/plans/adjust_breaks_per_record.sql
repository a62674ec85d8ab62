-- The events table after the per-record break adjustment of 2025-04-16.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
n AS (SELECT rec_id,
             CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN Event_Duration ELSE 0 END AS s,
             CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN Event_Duration + coalesce(Adjustment, 0) ELSE 0 END AS ns,
             CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN Event_Duration + coalesce(Adjustment, 0) ELSE 0 END AS b
      FROM ev WHERE CAST(UpdatedAt AS DATE) = DATE '2025-04-15'),
targets AS (
    SELECT rec_id,
           CASE WHEN s < 21600 AND b > 600 THEN 600 - b
                WHEN s > 21600 AND s < 36000 AND b > 1200 THEN 1200 - b
                WHEN ns > 36000 AND b > 1800 THEN 1800 - b END AS amount
    FROM n WHERE (s < 21600 AND b > 600) OR (s > 21600 AND s < 36000 AND b > 1200) OR (ns > 36000 AND b > 1800))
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
