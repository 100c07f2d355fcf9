-- with: loadable_rows
SELECT customer_id, customer_name, segment, min(order_date) AS valid_from
FROM loadable_rows r ANTI JOIN customer_versions USING (customer_id, customer_name, segment)
WHERE NOT EXISTS (FROM customer_versions v WHERE v.customer_id = r.customer_id AND v.valid_from >= r.order_date)
GROUP BY ALL
