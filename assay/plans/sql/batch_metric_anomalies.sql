-- Feed files whose row count or NULL e-mail rate departs from the seven files before them.
WITH m AS (SELECT file_name, min(batch_ts) AS batch_ts, count(*) AS row_count,
                  count_if(email IS NULL) / count(*) AS null_email_rate
           FROM customer_feed GROUP BY file_name),
w AS (SELECT *,
        avg(row_count) OVER p AS rc_mean, stddev_pop(row_count) OVER p AS rc_sd,
        avg(null_email_rate) OVER p AS nr_mean, stddev_pop(null_email_rate) OVER p AS nr_sd,
        count(*) OVER p AS n
      FROM m WINDOW p AS (ORDER BY batch_ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT file_name, batch_ts, row_count, CAST(null_email_rate AS DOUBLE) AS null_email_rate,
       CASE WHEN n < 7 THEN false WHEN rc_sd = 0 THEN abs(row_count - rc_mean) > 0 ELSE abs(row_count - rc_mean) > 3 * rc_sd END AS rows_anomaly,
       CASE WHEN n < 7 THEN false WHEN nr_sd = 0 THEN abs(null_email_rate - nr_mean) > 0 ELSE abs(null_email_rate - nr_mean) > 3 * nr_sd END AS null_rate_anomaly
FROM w
