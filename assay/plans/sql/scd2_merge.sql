-- The history after loading the first feed file.
WITH f AS (SELECT file_name FROM customer_feed ORDER BY batch_ts, file_name LIMIT 1),
     r AS (SELECT c.*, row_number() OVER (PARTITION BY customer_id
                   ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn
           FROM customer_feed c JOIN f USING (file_name)),
     k AS (SELECT * FROM r WHERE rn = 1),
     o AS (SELECT * FROM customer_history WHERE active_status = 'Y'),
     chg AS (
       SELECT k.customer_id, k.name, k.email, k.phone, k.batch_id, k.batch_ts,
              CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.target_customer_id = k.customer_id) THEN 'new' ELSE 'changed' END AS change_type
       FROM k WHERE NOT EXISTS (
         SELECT 1 FROM o WHERE o.target_customer_id = k.customer_id AND o.target_name IS NOT DISTINCT FROM k.name
           AND o.target_email IS NOT DISTINCT FROM k.email AND o.target_phone IS NOT DISTINCT FROM k.phone))
SELECT h.target_customer_id, h.target_name, h.target_email, h.target_phone, h.target_batch_id,
       CASE WHEN c.customer_id IS NOT NULL AND h.active_status = 'Y' THEN 'N' ELSE h.active_status END AS active_status,
       h.start_date,
       CASE WHEN c.customer_id IS NOT NULL AND h.active_status = 'Y' THEN c.batch_ts ELSE h.end_date END AS end_date
FROM customer_history h LEFT JOIN (SELECT * FROM chg WHERE change_type = 'changed') c ON c.customer_id = h.target_customer_id
UNION ALL
SELECT customer_id, name, email, phone, batch_id, 'Y', batch_ts, TIMESTAMP '9999-12-31 00:00:00' FROM chg
