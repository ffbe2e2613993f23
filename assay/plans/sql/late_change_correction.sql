WITH stated AS (
    SELECT target_customer_id AS id, target_name AS name, target_email AS email, target_phone AS phone,
           target_batch_id AS batch, start_date AS since
    FROM customer_history
    UNION ALL
    SELECT customer_id, name, email, phone, batch_id, updated_at FROM customer_feed
),
counted AS (
    SELECT * FROM stated
    QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY name DESC NULLS LAST, email DESC NULLS LAST,
                               phone DESC NULLS LAST, batch) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS place, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email,
           lag(phone) OVER w AS old_phone
    FROM counted WINDOW w AS (PARTITION BY id ORDER BY since)
),
opening AS (
    SELECT * FROM compared
    WHERE place = 1 OR name IS DISTINCT FROM old_name OR email IS DISTINCT FROM old_email OR phone IS DISTINCT FROM old_phone
)
SELECT id AS target_customer_id, name AS target_name, email AS target_email, phone AS target_phone,
       batch AS target_batch_id, CASE WHEN lead(since) OVER v IS NULL THEN 'Y' ELSE 'N' END AS active_status,
       since AS start_date, coalesce(lead(since) OVER v, TIMESTAMP '9999-12-31 00:00:00') AS end_date
FROM opening WINDOW v AS (PARTITION BY id ORDER BY since)
