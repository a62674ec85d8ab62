-- One row per rec_id of the events table.
SELECT DISTINCT * FROM clock_events
