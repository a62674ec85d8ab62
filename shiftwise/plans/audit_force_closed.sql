-- Events started on 2025-04-15 whose comment carries the force-close marker.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id, emp_id, CreatedAt, UpdatedAt, Comment FROM ev
WHERE CAST(CreatedAt AS DATE) = DATE '2025-04-15' AND contains(upper(Comment), 'MACHETE')
