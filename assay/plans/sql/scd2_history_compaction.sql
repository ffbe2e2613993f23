-- Back-to-back distinct versions of a customer with equal tracked values merged into one.
WITH d AS (SELECT DISTINCT * FROM customer_history),
w AS (
  SELECT *,
         CASE WHEN lag(end_date) OVER o = start_date
               AND lag(target_name) OVER o IS NOT DISTINCT FROM target_name
               AND lag(target_email) OVER o IS NOT DISTINCT FROM target_email
               AND lag(target_phone) OVER o IS NOT DISTINCT FROM target_phone
              THEN 0 ELSE 1 END AS starts_run
  FROM d WINDOW o AS (PARTITION BY target_customer_id ORDER BY start_date, end_date)),
r AS (
  SELECT *, sum(starts_run) OVER (PARTITION BY target_customer_id ORDER BY start_date, end_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM w)
SELECT target_customer_id,
       first(target_name ORDER BY start_date, end_date) AS target_name,
       first(target_email ORDER BY start_date, end_date) AS target_email,
       first(target_phone ORDER BY start_date, end_date) AS target_phone,
       first(target_batch_id ORDER BY start_date, end_date) AS target_batch_id,
       last(active_status ORDER BY start_date, end_date) AS active_status,
       min(start_date) AS start_date,
       last(end_date ORDER BY start_date, end_date) AS end_date
FROM r GROUP BY target_customer_id, run
