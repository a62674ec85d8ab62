-- Supervisor check list of 2025-04-15.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
d AS (SELECT * FROM ev WHERE CAST(CreatedAt AS DATE) = DATE '2025-04-15')
SELECT rec_id, 'force_closed' AS category, emp_id, CreatedAt, UpdatedAt, Comment, Adjuster
FROM d WHERE contains(upper(Comment), 'MACHETE')
UNION ALL
SELECT rec_id, 'auto_adjusted', emp_id, CreatedAt, UpdatedAt, Comment, Adjuster
FROM d WHERE upper(Adjuster) = 'AUTO-ADJUSTER'
