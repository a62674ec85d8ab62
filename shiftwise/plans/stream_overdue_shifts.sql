-- The first change of each record that leaves a shift open beyond its due time.
WITH ch AS (
  SELECT *, CreatedAt + to_seconds(coalesce(Scheduled_Duration, 510) * 60 + 3600) AS due_at,
         lead(change_ts) OVER (PARTITION BY rec_id ORDER BY change_id) AS next_ts
  FROM (SELECT DISTINCT * FROM clock_event_changes)
)
SELECT rec_id, emp_id, CreatedAt, due_at FROM ch
WHERE op <> 'delete' AND upper(Event_type) = 'SHIFT' AND UpdatedAt IS NULL AND CreatedAt IS NOT NULL
  AND due_at <= (SELECT max(change_ts) FROM ch) AND (next_ts IS NULL OR next_ts > due_at)
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY change_id) = 1
