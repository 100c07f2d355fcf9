-- with: sold_lines
SELECT category, sub_category, discount, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       total_profit::DOUBLE / nullif(total_sales, 0) AS margin
FROM sold_lines GROUP BY category, sub_category, discount
