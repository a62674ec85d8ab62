-- Closed events whose stored duration disagrees with their timestamps.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
c AS (SELECT rec_id, emp_id, datediff('second', CreatedAt, UpdatedAt) AS elapsed_s, Event_Duration,
             Event_Duration - datediff('second', CreatedAt, UpdatedAt) AS diff_s
      FROM ev WHERE CreatedAt IS NOT NULL AND UpdatedAt IS NOT NULL),
k AS (SELECT *, CASE WHEN Event_Duration IS NULL THEN 'null_duration' WHEN elapsed_s < 0 THEN 'negative'
                     WHEN abs(diff_s) = 1 THEN 'off_by_one' WHEN diff_s <> 0 THEN 'mismatch' END AS kind FROM c)
SELECT * FROM k WHERE kind IS NOT NULL
