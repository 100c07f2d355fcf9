-- with: loadable_rows
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, product_name FROM loadable_rows WHERE supplier_name IS NOT NULL
), reached(product_id, other) AS (
    SELECT product_id, product_id FROM loadable_rows
    UNION
    SELECT r.product_id, b.product_id
    FROM reached r JOIN names a ON a.product_id = r.other JOIN names b USING (product_name)
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM names n WHERE n.product_id = r.product_id) AS name_count
FROM reached r GROUP BY product_id
