-- Per feed file: rows, rows changed more than 24 hours before extraction, their share,
-- the oldest change and the largest delay in whole hours.
SELECT file_name, min(batch_ts) AS batch_ts, count(*) AS row_count,
       count_if(updated_at < batch_ts - INTERVAL 24 HOUR) AS late_rows,
       CAST(count_if(updated_at < batch_ts - INTERVAL 24 HOUR) AS DOUBLE) / count(*) AS late_share,
       min(updated_at) AS oldest_change,
       max(CAST(trunc((epoch_us(batch_ts) - epoch_us(updated_at)) / 3600000000.0) AS BIGINT)) AS max_lag_hours
FROM customer_feed GROUP BY file_name
