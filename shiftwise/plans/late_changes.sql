-- Changes that landed more than an hour after their commit.
WITH ch AS (SELECT DISTINCT * FROM clock_event_changes)
SELECT change_id, rec_id, op, change_ts, ingested_at,
       CAST((epoch_us(ingested_at) - epoch_us(change_ts)) // 1000000 AS BIGINT) AS lag_s
FROM ch WHERE ingested_at > change_ts + INTERVAL 3600 SECOND
