-- with: sold_lines, order_line_join
WITH fated AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sales,
           CASE WHEN line_id IN (SELECT line_id FROM sold_lines) THEN 'fact'
                WHEN line_id IN (SELECT line_id FROM order_line_join) THEN 'skipped'
                ELSE 'unjoined' END AS fate
    FROM oltp_order_lines LEFT JOIN oltp_orders USING (order_id)
)
SELECT order_month, count(*) AS source_lines, count(*) FILTER (fate = 'fact') AS fact_lines,
       count(*) FILTER (fate = 'skipped') AS skipped_lines,
       count(*) FILTER (fate = 'unjoined') AS unjoined_lines,
       sum(sales)::DECIMAL(22, 2) AS source_sales,
       sum(if(fate = 'fact', sales, 0))::DECIMAL(22, 2) AS fact_sales,
       sum(if(fate = 'skipped', sales, 0))::DECIMAL(22, 2) AS skipped_sales,
       sum(if(fate = 'unjoined', sales, 0))::DECIMAL(22, 2) AS unjoined_sales
FROM fated GROUP BY ALL
