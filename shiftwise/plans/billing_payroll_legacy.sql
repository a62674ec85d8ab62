-- Legacy signed ledgers of every event.
WITH ev AS (SELECT DISTINCT * FROM clock_events),
l0 AS (
    SELECT *,
        hour(CreatedAt) BETWEEN 6 AND 21 AS c_day, hour(UpdatedAt) BETWEEN 6 AND 21 AS u_day,
        CAST(CAST(CreatedAt AS DATE) AS TIMESTAMP) AS dc, CAST(CAST(UpdatedAt AS DATE) AS TIMESTAMP) AS du
    FROM ev),
l1 AS (
    SELECT *,
        CASE WHEN c_day AND u_day THEN datediff('second', CreatedAt, UpdatedAt)
             WHEN c_day THEN datediff('second', CreatedAt, du + INTERVAL 22 HOUR)
             WHEN u_day THEN datediff('second', dc + INTERVAL 6 HOUR, UpdatedAt)
             ELSE datediff('second', dc, du) END AS r_std,
        CASE WHEN c_day AND u_day THEN datediff('second', dc + INTERVAL 22 HOUR, du + INTERVAL 6 HOUR)
             WHEN c_day THEN datediff('second', dc + INTERVAL 22 HOUR, UpdatedAt)
             WHEN u_day THEN datediff('second', CreatedAt, du + INTERVAL 22 HOUR)
             ELSE datediff('second', CreatedAt, UpdatedAt) END AS r_grv
    FROM l0),
l2 AS (
    SELECT *,
        CASE WHEN r_std NOT BETWEEN 0 AND 50400 THEN 0 ELSE r_std END AS c_std,
        CASE WHEN r_grv NOT BETWEEN 0 AND 50400 THEN 0 ELSE r_grv END AS c_grv
    FROM l1),
l3 AS (
    SELECT *,
        CASE WHEN upper(Billable) = 'FALSE' THEN -c_std ELSE c_std END AS v_std_bill,
        CASE WHEN upper(Billable) = 'FALSE' THEN -c_grv ELSE c_grv END AS v_grav_bill,
        CASE WHEN upper(Payable) = 'FALSE' THEN -c_std ELSE c_std END AS v_std_pay,
        CASE WHEN upper(Payable) = 'FALSE' THEN -c_grv ELSE c_grv END AS v_grav_pay
    FROM l2),
legacy AS (
    SELECT *,
        CASE WHEN Adj_Type = 0 THEN (CASE WHEN v_std_bill < 0 THEN v_std_bill - Adjustment ELSE v_std_bill + Adjustment END) ELSE v_std_bill END AS c_std_bill,
        CASE WHEN Adj_Type = 1 THEN (CASE WHEN v_grav_bill < 0 THEN v_grav_bill - Adjustment ELSE v_grav_bill + Adjustment END) ELSE v_grav_bill END AS c_grav_bill,
        CASE WHEN Adj_Type = 0 THEN (CASE WHEN v_std_pay < 0 THEN v_std_pay - Adjustment ELSE v_std_pay + Adjustment END) ELSE v_std_pay END AS c_std_pay,
        CASE WHEN Adj_Type = 1 THEN (CASE WHEN v_grav_pay < 0 THEN v_grav_pay - Adjustment ELSE v_grav_pay + Adjustment END) ELSE v_grav_pay END AS c_grav_pay
    FROM l3)
SELECT rec_id, CAST(c_std_bill AS BIGINT) AS std_bill_dur, CAST(c_grav_bill AS BIGINT) AS grav_bill_duration,
       CAST(c_std_pay AS BIGINT) AS std_payroll_dur, CAST(c_grav_pay AS BIGINT) AS grav_payroll_dur FROM legacy
