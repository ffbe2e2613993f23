-- Inserts and closes of the first file's load.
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
SELECT customer_id, 'insert' AS action, batch_ts AS version_start, name, email, phone FROM chg
UNION ALL
SELECT DISTINCT o.target_customer_id, 'close', o.start_date, o.target_name, o.target_email, o.target_phone
FROM o JOIN chg ON chg.customer_id = o.target_customer_id AND chg.change_type = 'changed'
