-- with: dim_date, fact_sales
WITH counts(table_name, value) AS (
    SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
)
SELECT table_name, unnest(['rows prepared', 'rows written']) AS figure, value FROM counts
UNION ALL SELECT 'fact_sales', 'rows prepared', count(*) FROM oltp_order_lines
UNION ALL SELECT 'fact_sales', 'rows written', count(*) FROM fact_sales
UNION ALL SELECT 'skipped_lines', 'rows written', count(*)
          FROM oltp_order_lines ANTI JOIN sold_lines USING (line_id)
UNION ALL SELECT NULL, 'versions', count(*) FROM dim_customer
UNION ALL SELECT NULL, 'customers', count(DISTINCT customer_id) FROM dim_customer
