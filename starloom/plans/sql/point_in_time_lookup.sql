SELECT order_id, o.customer_id, order_date, customer_key, customer_name, segment
FROM oltp_orders o
LEFT JOIN customer_versions v
       ON v.customer_id = o.customer_id AND order_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from, customer_key) = 1
