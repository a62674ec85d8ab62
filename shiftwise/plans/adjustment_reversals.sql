-- Automatic adjustments whose next real write is a team lead's.
WITH entries AS (SELECT DISTINCT * FROM adjustment_changes),
marked AS (
  SELECT *, lag(change_id) OVER w IS NOT NULL AND lag(Adjustment) OVER w IS NOT DISTINCT FROM Adjustment
            AND lag(Adj_Type) OVER w IS NOT DISTINCT FROM Adj_Type AS repeats
  FROM entries WINDOW w AS (PARTITION BY rec_id ORDER BY change_id)
),
followed AS (
  SELECT *, lead(change_ts) OVER w AS reversed_at, lead(changed_by) OVER w AS reversed_by, lead(Adjustment) OVER w AS new_s
  FROM marked WHERE NOT repeats WINDOW w AS (PARTITION BY rec_id ORDER BY change_id)
),
ev AS (SELECT rec_id, any_value(emp_id) AS emp_id FROM clock_events GROUP BY rec_id)
SELECT change_id, f.rec_id, emp_id, change_ts AS adjusted_at, Adjustment AS auto_s, reversed_at, reversed_by, new_s,
       CASE WHEN new_s IS NULL OR new_s = 0 THEN 'removed' ELSE 'changed' END AS kind
FROM followed f LEFT JOIN ev USING (rec_id)
WHERE upper(changed_by) = 'AUTO-ADJUSTER' AND Adjustment <> 0 AND upper(reversed_by) LIKE 'TL-%'
