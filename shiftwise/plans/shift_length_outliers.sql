-- Shifts far from the employee's lower median shift length.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
s AS (SELECT rec_id, emp_id, upper(emp_id) AS k, Event_Duration AS d FROM ev
      WHERE coalesce(upper(Event_type) = 'SHIFT', false) AND emp_id IS NOT NULL AND UpdatedAt IS NOT NULL AND Event_Duration > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d) AS rn, count(*) OVER (PARTITION BY k) AS n FROM s),
med AS (SELECT k, min(d) AS median_s FROM r WHERE n >= 5 AND rn = CAST(ceil(n / 2.0) AS BIGINT) GROUP BY k)
SELECT s.rec_id, s.emp_id, s.d AS Event_Duration, med.median_s
FROM s JOIN med USING (k) WHERE s.d > 2 * med.median_s OR 2 * s.d < med.median_s
