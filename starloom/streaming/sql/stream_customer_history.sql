-- with: customer_history
SELECT * EXCLUDE (customer_key) FROM customer_history
