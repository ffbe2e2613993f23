-- Per calendar month: versions opened (by start_date) and closed versions ended (by end_date).
WITH e AS (
  SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, 1 AS opened, 0 AS closed FROM customer_history
  UNION ALL
  SELECT CAST(date_trunc('month', end_date) AS DATE), 0, 1 FROM customer_history WHERE active_status = 'N')
SELECT month, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed
FROM e WHERE month IS NOT NULL GROUP BY month
