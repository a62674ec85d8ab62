-- Changes that cannot be applied cleanly, with the first issue.
WITH ch AS (SELECT DISTINCT * FROM clock_event_changes),
f AS (SELECT rec_id, min(CASE WHEN op = 'delete' THEN change_id END) AS first_delete,
             min(CASE WHEN op = 'insert' THEN change_id END) AS first_insert FROM ch GROUP BY rec_id),
i AS (SELECT ch.change_id, ch.rec_id,
        CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
             WHEN ingested_at < change_ts THEN 'landed_before_commit'
             WHEN coalesce(first_delete < change_id, false) THEN 'after_delete'
             WHEN op IN ('update', 'delete') AND NOT coalesce(first_insert < change_id, false) THEN 'no_insert'
             WHEN op = 'insert' AND coalesce(first_insert < change_id, false) THEN 'double_insert' END AS issue
      FROM ch JOIN f USING (rec_id))
SELECT * FROM i WHERE issue IS NOT NULL
