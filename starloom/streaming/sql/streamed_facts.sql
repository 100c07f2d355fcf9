-- The facts that a streamed warehouse ends up with. Their keys depend on how the stream was cut.
-- with: first_order_rows, first_product_rows, build_customers
SELECT l.row_pos, l.order_id, l.product_id, p.category, o.customer_id, c.segment, o.city, o.country,
       o.ship_mode, o.order_priority, o.order_date, o.ship_date, l.sales, l.quantity
FROM loadable_rows l
JOIN first_order_rows o ON o.order_id = l.order_id
JOIN first_product_rows p ON p.product_id = l.product_id
JOIN build_customers c ON c.customer_id = o.customer_id
