-- The lines that become facts, with the columns of their parents.
SELECT * RENAME (category_name AS category)
FROM oltp_order_lines
JOIN oltp_orders USING (order_id)
JOIN oltp_customers USING (customer_id)
JOIN oltp_locations USING (location_id)
JOIN oltp_shippers USING (shipper_id)
JOIN oltp_products USING (product_id)
JOIN oltp_categories USING (category_id)
