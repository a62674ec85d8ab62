-- Shift and break tags of every event.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, coalesce(upper(Event_type) = 'SHIFT', false) AS is_shift, coalesce(upper(Event) = 'BREAK', false) AS is_break FROM ev
