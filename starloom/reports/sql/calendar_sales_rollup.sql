-- with: sold_lines
WITH dated AS (
    SELECT *, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month
    FROM sold_lines UNPIVOT (d FOR date_role IN (order_date AS 'order', ship_date AS 'ship'))
)
SELECT date_role,
       CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity, sum(sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit)::DECIMAL(22, 2) AS total_profit
FROM dated GROUP BY date_role, ROLLUP (year, quarter, month)
