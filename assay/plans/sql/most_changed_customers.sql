-- The twenty customers with the most distinct history rows.
WITH v AS (SELECT target_customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM customer_history) GROUP BY 1)
SELECT target_customer_id, versions,
       CAST(row_number() OVER (ORDER BY versions DESC, target_customer_id) AS INT) AS rank
FROM v ORDER BY versions DESC, target_customer_id LIMIT 20
