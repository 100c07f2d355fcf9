-- with: sold_lines
WITH months AS (
    SELECT country, unnest((SELECT generate_series(date_trunc('month', min(order_date))::TIMESTAMP,
                                                   max(order_date)::TIMESTAMP, INTERVAL 1 MONTH)
                            FROM sold_lines))::DATE AS order_month
    FROM (SELECT DISTINCT country FROM sold_lines)
), series AS (
    SELECT country, order_month, coalesce(sum(sales), 0)::DECIMAL(22, 2) AS total_sales
    FROM months
    LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM sold_lines)
         USING (country, order_month)
    GROUP BY ALL
)
SELECT *,
       (sum(total_sales) OVER (PARTITION BY country, year(order_month) ORDER BY order_month)
       )::DECIMAL(22, 2) AS year_to_date,
       lag(total_sales, 12) OVER (PARTITION BY country ORDER BY order_month) AS prior_year_sales,
       (total_sales - prior_year_sales)::DOUBLE / nullif(abs(prior_year_sales), 0) AS growth
FROM series
