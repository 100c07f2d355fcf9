SELECT row_number() OVER (ORDER BY category_name, sub_category, product_name, product_id) AS product_key,
       product_id, product_name, sub_category, category_name AS category,
       coalesce(supplier_name, 'Unknown') AS supplier_name
FROM oltp_products JOIN oltp_categories USING (category_id) LEFT JOIN oltp_suppliers USING (supplier_id)
