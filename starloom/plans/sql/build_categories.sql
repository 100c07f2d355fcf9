-- with: loadable_rows
SELECT row_number() OVER (ORDER BY category, sub_category) AS category_id,
       category AS category_name, sub_category
FROM loadable_rows GROUP BY category, sub_category
