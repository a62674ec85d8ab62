-- The totals after every landing date, recalculated in full, where they differ from those before.
WITH ch AS (SELECT DISTINCT *, CAST(ingested_at AS DATE) AS landed FROM clock_event_changes),
batches AS (SELECT DISTINCT landed AS batch_date FROM ch),
images AS (
  SELECT batch_date, arg_max(ch, change_id) AS i FROM batches JOIN ch ON landed <= batch_date GROUP BY batch_date, rec_id
),
totals AS (
  SELECT batch_date, upper(i.emp_id) AS emp_id, CAST(i.CreatedAt AS DATE) AS work_date,
         sum(coalesce(i.std_payroll_dur, 0) + coalesce(i.grav_payroll_dur, 0)) AS payroll_s,
         sum(coalesce(i.std_bill_dur, 0) + coalesce(i.grav_bill_duration, 0)) AS bill_s
  FROM images WHERE i.op <> 'delete' AND i.emp_id IS NOT NULL AND i.CreatedAt IS NOT NULL GROUP BY ALL
),
every AS (
  SELECT batch_date, emp_id, work_date, coalesce(payroll_s, 0)::BIGINT AS payroll_s, coalesce(bill_s, 0)::BIGINT AS bill_s
  FROM batches CROSS JOIN (SELECT DISTINCT emp_id, work_date FROM totals) LEFT JOIN totals USING (batch_date, emp_id, work_date)
),
changed AS (
  SELECT *, payroll_s - lag(payroll_s, 1, 0) OVER w AS payroll_change_s, bill_s - lag(bill_s, 1, 0) OVER w AS bill_change_s
  FROM every WINDOW w AS (PARTITION BY emp_id, work_date ORDER BY batch_date)
)
SELECT * FROM changed WHERE payroll_change_s <> 0 OR bill_change_s <> 0
