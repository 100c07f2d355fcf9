-- with: sold_lines
WITH sold AS (
    SELECT category, coalesce(supplier_name, 'Unknown') AS supplier_name, product_id,
           sum(sales) AS sales, sum(profit) AS profit
    FROM sold_lines LEFT JOIN oltp_suppliers USING (supplier_id) GROUP BY ALL
)
SELECT category, supplier_name, count(*) AS products, count(*) FILTER (profit < 0) AS losing_products,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS category_share
FROM sold GROUP BY category, supplier_name
