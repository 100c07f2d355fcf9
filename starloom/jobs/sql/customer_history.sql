-- with: customer_starts
SELECT row_number() OVER (ORDER BY customer_id, valid_from, customer_name, segment) AS customer_key, *,
       lead(valid_from) OVER w - 1 AS valid_to, (lead(valid_from) OVER w IS NULL)::INTEGER AS is_current
FROM customer_starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_name, segment)
