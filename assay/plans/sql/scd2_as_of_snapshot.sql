-- Versions valid at 2024-07-01 00:00:00 (half-open validity).
SELECT * FROM customer_history
WHERE start_date <= TIMESTAMP '2024-07-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00' < end_date
