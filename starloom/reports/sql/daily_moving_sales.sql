-- with: sold_lines, dim_date
WITH days AS (
    SELECT market, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT market FROM sold_lines)
), series AS (
    SELECT d.market, full_date, coalesce(sum(sales), 0)::DECIMAL(22, 2) AS total_sales
    FROM days d LEFT JOIN sold_lines s ON s.market = d.market AND order_date = full_date
    GROUP BY ALL
)
SELECT *, (sum(total_sales) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2) AS sales_7d,
       (sum(total_sales) OVER (w RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(22, 2) AS sales_28d
FROM series WINDOW w AS (PARTITION BY market ORDER BY full_date)
