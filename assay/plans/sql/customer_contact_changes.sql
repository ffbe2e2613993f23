-- Per month: customers whose e-mail or phone changed between consecutive versions.
WITH v AS (SELECT DISTINCT * FROM customer_history),
     p AS (SELECT target_customer_id AS c, CAST(date_trunc('month', start_date) AS DATE) AS month,
                  row_number() OVER w > 1 AND target_email IS DISTINCT FROM lag(target_email) OVER w AS e,
                  row_number() OVER w > 1 AND target_phone IS DISTINCT FROM lag(target_phone) OVER w AS f
           FROM v WINDOW w AS (PARTITION BY target_customer_id ORDER BY start_date))
SELECT month, count(DISTINCT c) AS customers, count(DISTINCT CASE WHEN e THEN c END) AS email_customers,
       count(DISTINCT CASE WHEN f THEN c END) AS phone_customers
FROM p WHERE e OR f GROUP BY month
