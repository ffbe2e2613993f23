-- A new history from the first feed file: one open version per customer.
WITH f AS (SELECT file_name FROM customer_feed ORDER BY batch_ts, file_name LIMIT 1),
     r AS (SELECT c.*, row_number() OVER (PARTITION BY customer_id
                   ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn
           FROM customer_feed c JOIN f USING (file_name))
SELECT customer_id AS target_customer_id, name AS target_name, email AS target_email, phone AS target_phone,
       batch_id AS target_batch_id, 'Y' AS active_status, batch_ts AS start_date,
       TIMESTAMP '9999-12-31 00:00:00' AS end_date
FROM r WHERE rn = 1
