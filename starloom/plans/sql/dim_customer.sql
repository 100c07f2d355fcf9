SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name, segment,
       min(order_date) AS valid_from, NULL::DATE AS valid_to, 1 AS is_current
FROM oltp_customers JOIN oltp_orders USING (customer_id)
GROUP BY customer_id, customer_name, segment
