-- with: fact_sales
SELECT order_date_key, count(*) AS fact_count, min(sales_key) AS first_sales_key,
       max(sales_key) AS last_sales_key, count(DISTINCT customer_key) AS customers,
       sum(sales)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM fact_sales GROUP BY ALL
