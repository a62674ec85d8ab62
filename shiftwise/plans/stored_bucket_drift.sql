-- Closed events whose stored buckets differ from the live rules' buckets.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
b0 AS (
    SELECT *,
        CASE WHEN CreatedAt IS NOT NULL AND UpdatedAt IS NOT NULL THEN
            datediff('second', greatest(CreatedAt, CAST(CAST(CreatedAt AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR),
                               least(UpdatedAt, CAST(CAST(CreatedAt AS DATE) AS TIMESTAMP) + INTERVAL 22 HOUR))
        END AS o
    FROM ev WHERE UpdatedAt IS NOT NULL AND (std_hours_duration IS NOT NULL OR graveyard_duration IS NOT NULL)),
b1 AS (
    SELECT *,
        CASE WHEN Event_Duration IS NULL OR o < 0 THEN 0 WHEN Event_Duration - o = 1 THEN Event_Duration ELSE o END AS c_std,
        CASE WHEN Event_Duration IS NULL THEN NULL WHEN o < 0 THEN Event_Duration
             WHEN Event_Duration - o = 1 THEN 0 ELSE Event_Duration - o END AS c_grv
    FROM b0)
SELECT rec_id, emp_id, std_hours_duration AS stored_std_s, graveyard_duration AS stored_grave_s,
       CAST(c_std AS BIGINT) AS std_s, CAST(c_grv AS BIGINT) AS grave_s,
       std_hours_duration - c_std AS std_diff_s, graveyard_duration - c_grv AS grave_diff_s
FROM b1
WHERE std_hours_duration IS DISTINCT FROM c_std OR graveyard_duration IS DISTINCT FROM c_grv
