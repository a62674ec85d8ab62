-- Events started on 2025-04-15 that the automatic adjuster changed.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Adjustment, Adjuster, adj_time, Comment FROM ev
WHERE CAST(CreatedAt AS DATE) = DATE '2025-04-15' AND upper(Adjuster) = 'AUTO-ADJUSTER'
