-- with: build_shippers, build_suppliers, build_categories
SELECT 'shippers' AS table_name, shipper_id AS id, ship_mode AS name, NULL::VARCHAR AS sub_category
FROM build_shippers
UNION ALL SELECT 'suppliers', *, NULL FROM build_suppliers
UNION ALL SELECT 'categories', * FROM build_categories
