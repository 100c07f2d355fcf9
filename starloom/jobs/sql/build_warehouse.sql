-- with: csv_cells as extract_cells
-- with: build_customers, build_locations, build_shippers, build_suppliers, build_categories
-- with: build_customers as oltp_customers, build_locations as oltp_locations
-- with: build_shippers as oltp_shippers, build_suppliers as oltp_suppliers
-- with: build_categories as oltp_categories, build_products as oltp_products
-- with: build_orders as oltp_orders, build_order_lines as oltp_order_lines
-- with: dim_date, fact_sales
SELECT 'normalized' AS layer, 'order_lines' AS table_name, count(*) AS row_count, max(line_id) AS max_key,
       coalesce(sum(sales), 0)::DECIMAL(22, 2) AS total_sales,
       coalesce(sum(profit), 0)::DECIMAL(22, 2) AS total_profit
FROM oltp_order_lines
UNION ALL SELECT 'normalized', 'customers', count(*), NULL, NULL, NULL FROM oltp_customers
UNION ALL SELECT 'normalized', 'locations', count(*), max(location_id), NULL, NULL FROM oltp_locations
UNION ALL SELECT 'normalized', 'shippers', count(*), max(shipper_id), NULL, NULL FROM oltp_shippers
UNION ALL SELECT 'normalized', 'suppliers', count(*), max(supplier_id), NULL, NULL FROM oltp_suppliers
UNION ALL SELECT 'normalized', 'categories', count(*), max(category_id), NULL, NULL FROM oltp_categories
UNION ALL SELECT 'normalized', 'products', count(*), NULL, NULL, NULL FROM oltp_products
UNION ALL SELECT 'normalized', 'orders', count(*), NULL, NULL, NULL FROM oltp_orders
UNION ALL SELECT 'star', 'dim_date', count(*), max(date_key), NULL, NULL FROM dim_date
UNION ALL SELECT 'star', 'dim_product', count(*), max(product_key), NULL, NULL FROM dim_product
UNION ALL SELECT 'star', 'dim_customer', count(*), max(customer_key), NULL, NULL FROM dim_customer
UNION ALL SELECT 'star', 'dim_location', count(*), max(location_key), NULL, NULL FROM dim_location
UNION ALL SELECT 'star', 'dim_ship_mode', count(*), max(ship_mode_key), NULL, NULL FROM dim_ship_mode
UNION ALL SELECT 'star', 'fact_sales', count(*), max(sales_key), coalesce(sum(sales), 0)::DECIMAL(22, 2),
                 coalesce(sum(profit), 0)::DECIMAL(22, 2)
          FROM fact_sales
