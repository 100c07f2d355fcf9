-- with: order_line_join, dim_product, dim_customer, uncovered_orders
WITH late AS (
    SELECT customer_id, (SELECT coalesce(max(customer_key), 0) FROM customer_versions)
                        + row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM dim_customer ANTI JOIN customer_versions USING (customer_id)
)
SELECT line_id, customer_id, order_date, sales, customer_key IS NOT NULL AS recovered, customer_key
FROM order_line_join
JOIN dim_product USING (product_id) JOIN uncovered_orders USING (order_id) LEFT JOIN late USING (customer_id)
