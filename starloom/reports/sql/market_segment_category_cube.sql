-- with: sold_lines
SELECT market, segment, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customers, sum(sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit)::DECIMAL(22, 2) AS total_profit, total_profit::DOUBLE / nullif(total_sales, 0) AS margin
FROM sold_lines GROUP BY CUBE (market, segment, category) HAVING line_count > 0
