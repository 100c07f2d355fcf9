-- with: sold_lines
SELECT country, year(order_date)::INTEGER AS order_year,
       (row_number() OVER (PARTITION BY country, order_year ORDER BY sum(sales) DESC, product_id)
       )::INTEGER AS sales_rank,
       product_id, product_name, sum(sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit)::DECIMAL(22, 2) AS total_profit, sum(quantity)::BIGINT AS total_quantity
FROM sold_lines GROUP BY country, order_year, product_id, product_name QUALIFY sales_rank <= 10
