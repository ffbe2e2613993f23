-- Per file and customer: the kept row (latest change, ties to greatest values, NULL lowest).
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, customer_id
              ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY file_name, customer_id) AS rows_in_file
  FROM customer_feed)
SELECT file_name, customer_id, batch_ts, name, email, phone, updated_at, rows_in_file FROM r WHERE rn = 1
