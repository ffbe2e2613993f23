-- Identical changes found in more than one feed file.
SELECT customer_id, name, email, phone, updated_at, count(DISTINCT file_name) AS files, count(*) AS copies,
       first(file_name ORDER BY batch_ts, file_name) AS first_file
FROM customer_feed GROUP BY customer_id, name, email, phone, updated_at
HAVING count(DISTINCT file_name) > 1
