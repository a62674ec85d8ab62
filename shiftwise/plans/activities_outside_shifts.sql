-- Seconds of breaks and other activities that no shift of the employee covers.
-- Covered time is summed over the pieces between neighbouring times of an activity's shifts.
WITH ev AS (
    SELECT DISTINCT rec_id, emp_id, upper(emp_id) AS k, Event, Event_type, CreatedAt, UpdatedAt
    FROM clock_events WHERE emp_id IS NOT NULL AND CreatedAt IS NOT NULL),
shifts AS (
    SELECT k, CreatedAt AS s, coalesce(UpdatedAt, TIMESTAMP '9999-01-01') AS e FROM ev
    WHERE upper(Event_type) = 'SHIFT' AND coalesce(UpdatedAt, TIMESTAMP '9999-01-01') > CreatedAt),
a AS (SELECT * FROM ev WHERE upper(Event_type) IS DISTINCT FROM 'SHIFT' AND UpdatedAt > CreatedAt),
cut AS (
    SELECT a.rec_id, greatest(a.CreatedAt, s.s) AS s, least(a.UpdatedAt, s.e) AS e
    FROM a JOIN shifts s ON a.k = s.k AND s.s < a.UpdatedAt AND s.e > a.CreatedAt),
-- A piece counts from where all earlier-starting pieces have ended.
pieces AS (
    SELECT rec_id, s, e, max(e) OVER (PARTITION BY rec_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done
    FROM cut),
covered AS (
    SELECT rec_id, sum(greatest(0, datediff('second', greatest(s, coalesce(done, s)), e))) AS secs FROM pieces GROUP BY rec_id)
SELECT a.rec_id, a.emp_id, a.Event, a.CreatedAt, a.UpdatedAt,
       CAST(datediff('second', a.CreatedAt, a.UpdatedAt) - coalesce(c.secs, 0) AS BIGINT) AS uncovered_s
FROM a LEFT JOIN covered c USING (rec_id)
WHERE datediff('second', a.CreatedAt, a.UpdatedAt) > coalesce(c.secs, 0)
