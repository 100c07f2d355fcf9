SELECT 'normalized' AS layer, 'customers' AS table_name, 3 AS column_count, count(*) AS row_count
FROM oltp_customers
UNION ALL SELECT 'normalized', 'locations', 7, count(*) FROM oltp_locations
UNION ALL SELECT 'normalized', 'shippers', 2, count(*) FROM oltp_shippers
UNION ALL SELECT 'normalized', 'suppliers', 2, count(*) FROM oltp_suppliers
UNION ALL SELECT 'normalized', 'categories', 3, count(*) FROM oltp_categories
UNION ALL SELECT 'normalized', 'products', 4, count(*) FROM oltp_products
UNION ALL SELECT 'normalized', 'orders', 7, count(*) FROM oltp_orders
UNION ALL SELECT 'normalized', 'order_lines', 8, count(*) FROM oltp_order_lines
UNION ALL SELECT 'star', *, 0
          FROM (VALUES ('dim_date', 13), ('dim_product', 6), ('dim_customer', 7), ('dim_location', 7),
                       ('dim_ship_mode', 3), ('fact_sales', 14))
