-- Distinct employees on shift and shift seconds per site and clock hour.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
s AS (SELECT Site_Location, upper(emp_id) AS k, CreatedAt AS c, UpdatedAt AS u FROM ev
      WHERE coalesce(upper(Event_type) = 'SHIFT', false) AND emp_id IS NOT NULL AND UpdatedAt > CreatedAt),
h AS (SELECT s.*, unnest(generate_series(date_trunc('hour', c), u - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start FROM s)
SELECT Site_Location, hour_start, count(DISTINCT k) AS n_employees,
       CAST(sum(datediff('second', greatest(c, hour_start), least(u, hour_start + INTERVAL 1 HOUR))) AS BIGINT) AS shift_s
FROM h GROUP BY Site_Location, hour_start
