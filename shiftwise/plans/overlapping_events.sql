-- Closed shifts overlapping other shifts of the same employee (pairwise check).
WITH ev AS (SELECT DISTINCT * FROM clock_events),
s AS (SELECT rec_id, emp_id, upper(emp_id) AS k, CreatedAt AS c, UpdatedAt AS u FROM ev
      WHERE coalesce(upper(Event_type) = 'SHIFT', false) AND emp_id IS NOT NULL AND UpdatedAt IS NOT NULL AND UpdatedAt > CreatedAt)
SELECT a.rec_id, a.emp_id, count(*) AS n_overlapping
FROM s a JOIN s b ON a.k = b.k AND a.rec_id <> b.rec_id AND b.c < a.u AND a.c < b.u
GROUP BY a.rec_id, a.emp_id
