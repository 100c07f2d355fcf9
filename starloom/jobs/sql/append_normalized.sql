-- with: loadable_rows, stored_places
WITH stored(table_name, member, id) AS (
    SELECT 'customers', [customer_id], NULL::BIGINT FROM oltp_customers
    UNION ALL SELECT 'locations', [city, state, country, postal_code, region, market], location_id
              FROM stored_places
    UNION ALL SELECT 'shippers', [ship_mode], shipper_id FROM oltp_shippers
    UNION ALL SELECT 'suppliers', [supplier_name], supplier_id FROM oltp_suppliers
    UNION ALL SELECT 'categories', [category_name, sub_category], category_id FROM oltp_categories
    UNION ALL SELECT 'products', [product_id], NULL FROM oltp_products
    UNION ALL SELECT 'orders', [order_id], NULL FROM oltp_orders
    UNION ALL SELECT 'order_lines', ['stored'], line_id FROM oltp_order_lines
), prepared(table_name, member) AS (
    SELECT 'customers', [customer_id] FROM loadable_rows
    UNION SELECT 'locations', [city, state, country, postal_code, region, market] FROM loadable_rows
    UNION SELECT 'shippers', [ship_mode] FROM loadable_rows
    UNION SELECT 'suppliers', [supplier_name] FROM loadable_rows WHERE supplier_name IS NOT NULL
    UNION SELECT 'categories', [category, sub_category] FROM loadable_rows
    UNION SELECT 'products', [product_id] FROM loadable_rows
    UNION SELECT 'orders', [order_id] FROM loadable_rows
    UNION SELECT 'order_lines', [row_pos::VARCHAR] FROM loadable_rows
), tagged(table_name, kind, id) AS (
    SELECT table_name, 'stored', id FROM stored
    UNION ALL SELECT table_name, 'prepared', NULL FROM prepared
    UNION ALL SELECT table_name, 'new', NULL FROM prepared ANTI JOIN stored USING (table_name, member)
    UNION ALL SELECT unnest(['customers', 'locations', 'shippers', 'suppliers', 'categories', 'products',
                             'orders', 'order_lines']), 'listed', NULL
)
SELECT table_name, count(*) FILTER (kind = 'stored') AS rows_before,
       count(*) FILTER (kind = 'prepared') AS rows_prepared,
       count(*) FILTER (kind = 'new') AS rows_inserted, rows_before + rows_inserted AS rows_after,
       CASE WHEN table_name NOT IN ('customers', 'products', 'orders') AND rows_after > 0
            THEN coalesce(max(id), 0) + rows_inserted END AS max_id
FROM tagged GROUP BY table_name
