-- with: loadable_rows
SELECT customer_id, customer_name, segment, min(order_date) AS valid_from FROM loadable_rows GROUP BY ALL
