-- Open rows of the shard after its whole change log.
WITH ch AS (SELECT DISTINCT * FROM clock_event_changes),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY change_id DESC) AS rn FROM ch) WHERE rn = 1)
SELECT rec_id, emp_id, Event, CreatedAt FROM latest
WHERE op <> 'delete' AND UpdatedAt IS NULL AND emp_id IS NOT NULL
