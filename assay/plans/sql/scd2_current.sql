-- Open versions of the customer history.
SELECT * FROM customer_history WHERE active_status = 'Y'
