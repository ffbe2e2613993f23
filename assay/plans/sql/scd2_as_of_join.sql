-- Each feed row with the history version valid at its updated_at.
SELECT f.customer_id, f.file_name, f.updated_at, f.name, h.target_name AS history_name, h.start_date AS history_start
FROM customer_feed f LEFT JOIN customer_history h
  ON h.target_customer_id = f.customer_id AND h.start_date <= f.updated_at AND f.updated_at < h.end_date
