-- with: resolve_product_keys
SELECT category, sub_category, count(*) AS products FROM resolve_product_keys WHERE NOT accepted GROUP BY ALL
