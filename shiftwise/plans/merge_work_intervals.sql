-- Merged periods of recorded time per employee (ordered scan).
WITH ev AS (SELECT DISTINCT * FROM clock_events),
r AS (SELECT rec_id, upper(emp_id) AS k, emp_id, CreatedAt AS c, UpdatedAt AS u FROM ev
      WHERE emp_id IS NOT NULL AND UpdatedAt IS NOT NULL AND CreatedAt IS NOT NULL AND UpdatedAt >= CreatedAt),
m AS (SELECT *, max(u) OVER (PARTITION BY k ORDER BY c, u, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR c > prev_end THEN 1 ELSE 0 END)
                 OVER (PARTITION BY k ORDER BY c, u, rec_id ROWS UNBOUNDED PRECEDING) AS grp FROM m),
names AS (SELECT k, min(emp_id) AS emp_id FROM r GROUP BY k)
SELECT names.emp_id, min(c) AS period_start, max(u) AS period_end, count(*) AS n_events,
       datediff('second', min(c), max(u)) AS span_s
FROM g JOIN names USING (k) GROUP BY names.emp_id, g.k, grp
