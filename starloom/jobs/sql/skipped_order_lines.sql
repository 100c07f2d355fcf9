-- with: dim_product
SELECT line_id, l.order_id, sales,
       concat_ws(', ',
                 CASE WHEN product_key IS NULL THEN 'ProductID=' || l.product_id END,
                 CASE WHEN order_date IS NULL THEN 'OrderID=' || l.order_id END,
                 CASE WHEN segment IS NULL THEN 'CustomerID=' || o.customer_id END,
                 CASE WHEN city IS NULL THEN 'LocationID=' || o.location_id END,
                 CASE WHEN ship_mode IS NULL THEN 'ShipperID=' || o.shipper_id END) AS reason
FROM oltp_order_lines l
LEFT JOIN dim_product USING (product_id)
LEFT JOIN oltp_orders o USING (order_id)
LEFT JOIN oltp_customers USING (customer_id)
LEFT JOIN oltp_locations USING (location_id)
LEFT JOIN oltp_shippers USING (shipper_id)
WHERE reason != ''
