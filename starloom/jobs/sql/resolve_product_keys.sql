-- with: first_product_rows
SELECT product_id, category, p.sub_category, p.supplier_name, max(c.category_id) AS category_id,
       max(s.supplier_id) AS supplier_id, count(c.category_id) > 0 AS accepted
FROM first_product_rows p
LEFT JOIN oltp_categories c ON c.category_name = p.category AND c.sub_category = p.sub_category
LEFT JOIN oltp_suppliers s ON s.supplier_name = p.supplier_name
GROUP BY ALL
