-- with: csv_cells as extract_cells
-- with: build_order_lines, build_orders, build_customers, first_order_rows, first_product_rows
SELECT l.*, o.customer_id, c.customer_name, c.segment, location_id, o.city, o.country, o.ship_mode,
       o.order_priority, o.order_date, o.ship_date, p.product_name, p.category AS category_name,
       p.sub_category, p.supplier_name
FROM build_order_lines l
JOIN first_order_rows o ON o.order_id = l.order_id
JOIN build_orders b ON b.order_id = l.order_id
JOIN build_customers c ON c.customer_id = o.customer_id
JOIN first_product_rows p ON p.product_id = l.product_id
