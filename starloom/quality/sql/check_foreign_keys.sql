WITH dangling(child_table, child_column, missing_value) AS (
    SELECT 'oltp_products', 'category_id', category_id::VARCHAR
    FROM oltp_products ANTI JOIN oltp_categories USING (category_id)
    UNION ALL SELECT 'oltp_products', 'supplier_id', supplier_id
              FROM oltp_products ANTI JOIN oltp_suppliers USING (supplier_id)
    UNION ALL SELECT 'oltp_orders', 'customer_id', customer_id
              FROM oltp_orders ANTI JOIN oltp_customers USING (customer_id)
    UNION ALL SELECT 'oltp_orders', 'location_id', location_id
              FROM oltp_orders ANTI JOIN oltp_locations USING (location_id)
    UNION ALL SELECT 'oltp_orders', 'shipper_id', shipper_id
              FROM oltp_orders ANTI JOIN oltp_shippers USING (shipper_id)
    UNION ALL SELECT 'oltp_order_lines', 'order_id', order_id
              FROM oltp_order_lines ANTI JOIN oltp_orders USING (order_id)
    UNION ALL SELECT 'oltp_order_lines', 'product_id', product_id
              FROM oltp_order_lines ANTI JOIN oltp_products USING (product_id)
    UNION ALL SELECT 'customer_versions', 'customer_id', customer_id
              FROM customer_versions ANTI JOIN oltp_customers USING (customer_id)
)
SELECT *, count(*) AS child_rows FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
