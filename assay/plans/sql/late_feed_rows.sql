-- Feed rows changed more than 24 hours before their file was extracted.
SELECT customer_id, file_name, batch_ts, updated_at,
       CAST(floor((epoch_us(batch_ts) - epoch_us(updated_at)) / 3600000000.0) AS BIGINT) AS lag_hours
FROM customer_feed WHERE updated_at < batch_ts - INTERVAL 24 HOUR
