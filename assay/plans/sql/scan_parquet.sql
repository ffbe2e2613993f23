-- The feed as it is.
SELECT * FROM customer_feed
