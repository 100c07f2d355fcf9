-- with: loadable_extract
SELECT order_date, market, category, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       count(*) FILTER (arrived_at::DATE - order_date > 30) AS late_lines
FROM loadable_extract GROUP BY ALL
