-- Per-record raw and net seconds of rows ended on 2025-04-15.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id,
       CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN Event_Duration ELSE 0 END AS shift_s,
       CASE WHEN coalesce(upper(Event_type) = 'SHIFT', false) THEN Event_Duration + coalesce(Adjustment, 0) ELSE 0 END AS net_shift_s,
       CASE WHEN coalesce(upper(Event) = 'BREAK', false) THEN Event_Duration + coalesce(Adjustment, 0) ELSE 0 END AS net_break_s
FROM ev WHERE CAST(UpdatedAt AS DATE) = DATE '2025-04-15'
