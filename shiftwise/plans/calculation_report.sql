-- Status of each event the calculator processes at 2025-04-16 00:05:00.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT rec_id,
       CASE WHEN Event_Duration IS NULL THEN 'null_duration'
            WHEN Adj_Type IN (0, 1) AND Adjustment IS NULL THEN 'null_adjustment'
            WHEN Billable IS NULL THEN 'null_billable'
            WHEN Payable IS NULL THEN 'null_payable' ELSE 'ok' END AS status
FROM ev WHERE (UpdatedAt IS NOT NULL AND CreatedAt >= TIMESTAMP '2025-04-14 00:05:00' AND CreatedAt < TIMESTAMP '2025-04-15 00:05:00' AND (std_hours_duration IS NULL OR graveyard_duration IS NULL))
