-- Live buckets after the adjustment of every closed event.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
b0 AS (
    SELECT *,
        CASE WHEN CreatedAt IS NOT NULL AND UpdatedAt IS NOT NULL THEN
            datediff('second', greatest(CreatedAt, CAST(CAST(CreatedAt AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR),
                               least(UpdatedAt, CAST(CAST(CreatedAt AS DATE) AS TIMESTAMP) + INTERVAL 22 HOUR))
        END AS o
    FROM ev),
b1 AS (
    SELECT *,
        CASE WHEN Event_Duration IS NULL OR o < 0 THEN 0 WHEN Event_Duration - o = 1 THEN Event_Duration ELSE o END AS c_std,
        CASE WHEN Event_Duration IS NULL THEN NULL WHEN o < 0 THEN Event_Duration
             WHEN Event_Duration - o = 1 THEN 0 ELSE Event_Duration - o END AS c_grv
    FROM b0),
b2 AS (
    SELECT *,
        CASE WHEN Adj_Type = 0 THEN (CASE WHEN c_std > 0 THEN c_std + Adjustment ELSE c_std - Adjustment END) ELSE c_std END AS a_std,
        CASE WHEN Adj_Type = 1 THEN (CASE WHEN c_grv > 0 THEN c_grv + Adjustment ELSE c_grv - Adjustment END) ELSE c_grv END AS a_grv,
        Billable IS NOT NULL AND NOT (coalesce(Adj_Type IN (0, 1), false) AND Adjustment IS NULL) AS bill_ok,
        CASE WHEN upper(Billable) = 'TRUE' THEN 1 ELSE -1 END AS bill_sign,
        CASE WHEN upper(Payable) = 'TRUE' THEN 1 ELSE -1 END AS pay_sign
    FROM b1),
live AS (
    SELECT *,
        CASE WHEN bill_ok THEN a_std * bill_sign END AS c_std_bill,
        CASE WHEN bill_ok THEN a_grv * bill_sign END AS c_grav_bill,
        CASE WHEN bill_ok AND Payable IS NOT NULL THEN a_std * pay_sign END AS c_std_pay,
        CASE WHEN bill_ok AND Payable IS NOT NULL THEN a_grv * pay_sign END AS c_grav_pay
    FROM b2)
SELECT rec_id, CAST(a_std AS BIGINT) AS adj_std_s, CAST(a_grv AS BIGINT) AS adj_grave_s FROM live WHERE UpdatedAt IS NOT NULL
