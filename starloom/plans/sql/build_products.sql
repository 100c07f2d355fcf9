-- with: first_product_rows, build_categories, build_suppliers
SELECT product_id, product_name, category_id, supplier_id
FROM first_product_rows p
JOIN build_categories c ON c.category_name = p.category AND c.sub_category = p.sub_category
LEFT JOIN build_suppliers USING (supplier_name)
