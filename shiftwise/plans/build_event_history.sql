-- Each event's image from one change to the next.
WITH ch AS (SELECT DISTINCT * FROM clock_event_changes),
spans AS (SELECT *, lead(change_ts) OVER (PARTITION BY rec_id ORDER BY change_id) AS valid_to FROM ch)
SELECT * EXCLUDE (change_ts, ingested_at, op), change_ts AS valid_from FROM spans WHERE op <> 'delete'
