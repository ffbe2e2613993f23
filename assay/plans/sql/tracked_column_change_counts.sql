-- Changes per tracked column between consecutive distinct versions of a customer.
WITH d AS (SELECT DISTINCT * FROM customer_history),
w AS (SELECT target_name, target_email, target_phone,
             lag(target_name) OVER o AS pn, lag(target_email) OVER o AS pe, lag(target_phone) OVER o AS pp,
             row_number() OVER o AS rn
      FROM d WINDOW o AS (PARTITION BY target_customer_id ORDER BY start_date, end_date))
SELECT 'target_name' AS column_name, CAST(count_if(rn > 1 AND pn IS DISTINCT FROM target_name) AS BIGINT) AS changes FROM w
UNION ALL SELECT 'target_email', CAST(count_if(rn > 1 AND pe IS DISTINCT FROM target_email) AS BIGINT) FROM w
UNION ALL SELECT 'target_phone', CAST(count_if(rn > 1 AND pp IS DISTINCT FROM target_phone) AS BIGINT) FROM w
