-- with: loadable_rows, dim_product
WITH latest AS (
    SELECT product_id, product_name, sub_category, category,
           coalesce(supplier_name, 'Unknown') AS supplier_name
    FROM loadable_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, row_pos DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * EXCLUDE (product_key) FROM dim_product
)
SELECT *, 'unchanged' AS action FROM dim_product ANTI JOIN changed USING (product_id)
UNION ALL
SELECT product_key, changed.*, 'updated' FROM changed JOIN dim_product USING (product_id)
UNION ALL
SELECT (SELECT count(*) FROM dim_product)
       + row_number() OVER (ORDER BY category, sub_category, product_name, product_id), *, 'inserted'
FROM changed ANTI JOIN dim_product USING (product_id)
