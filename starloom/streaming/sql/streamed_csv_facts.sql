-- The facts that a warehouse streamed from CSV files ends up with, without their keys.
-- with: loadable_records, first_order_rows, first_product_rows, build_customers
SELECT l.file_name, l.record_no, l.order_id, l.product_id, p.category, o.customer_id, c.segment, o.city, o.country,
       o.market, o.ship_mode, o.order_priority, o.order_date, o.ship_date, l.sales, l.quantity,
       l.discount::DECIMAL(6, 4) AS discount, l.profit, l.shipping_cost
FROM loadable_records l
JOIN first_order_rows o ON o.order_id = l.order_id
JOIN first_product_rows p ON p.product_id = l.product_id
JOIN build_customers c ON c.customer_id = o.customer_id
WHERE abs(l.discount) < 100
