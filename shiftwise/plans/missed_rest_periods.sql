-- Duties of over 13 hours: shifts without a rest of 11 hours between them.
WITH shifts AS (
  SELECT DISTINCT rec_id, emp_id, upper(emp_id) AS k, CreatedAt AS s, UpdatedAt AS e FROM clock_events
  WHERE upper(Event_type) = 'SHIFT' AND emp_id IS NOT NULL AND UpdatedAt > CreatedAt
),
rests AS (
  SELECT *, epoch_us(s) - epoch_us(max(e) OVER (
    PARTITION BY k ORDER BY s, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS rest
  FROM shifts
),
duties AS (
  SELECT *, count(*) FILTER (rest IS NULL OR rest >= 11 * 3600000000) OVER (PARTITION BY k ORDER BY s, rec_id) AS duty
  FROM rests
)
SELECT min(emp_id) AS emp_id, min(s) AS duty_start, max(e) AS duty_end, count(*) AS n_shifts,
       greatest(0, coalesce(max(rest) FILTER (rest < 11 * 3600000000), 0)) // 1000000 AS longest_rest_s
FROM duties GROUP BY k, duty HAVING max(e) - min(s) > INTERVAL 13 HOUR
