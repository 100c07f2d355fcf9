-- with: sold_lines
WITH sold AS (
    SELECT product_id, sum(sales)::DECIMAL(22, 2) AS total_sales FROM sold_lines GROUP BY ALL
    HAVING total_sales > 0
)
SELECT product_id, row_number() OVER w AS sales_rank, total_sales,
       (sum(total_sales) OVER w)::DECIMAL(22, 2) AS cumulative_sales,
       cumulative_sales::DOUBLE / sum(total_sales) OVER () AS cumulative_share,
       CASE WHEN cumulative_sales - total_sales < 0.80 * sum(total_sales) OVER () THEN 'A'
            WHEN cumulative_sales - total_sales < 0.95 * sum(total_sales) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold WINDOW w AS (ORDER BY total_sales DESC, product_id)
