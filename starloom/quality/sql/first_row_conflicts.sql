-- with: loadable_rows
WITH shown AS (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos))::VARCHAR FROM loadable_rows),
claims AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, attribute, value, row_pos FROM shown
    UNPIVOT (value FOR attribute IN (customer_name, segment))
    UNION ALL
    SELECT 'product', product_id, attribute, value, row_pos FROM shown
    UNPIVOT (value FOR attribute IN (product_name, category, sub_category))
    UNION ALL
    SELECT 'order', order_id, attribute, value, row_pos FROM shown
    UNPIVOT (value FOR attribute IN (customer_id, city, state, country, market, ship_mode, order_priority,
                                     order_date, ship_date))
), judged AS (
    SELECT *, first(value) OVER (PARTITION BY entity, entity_id, attribute ORDER BY row_pos) AS kept_value
    FROM claims
)
SELECT entity, entity_id, attribute, kept_value, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (value != kept_value) AS overruled_rows
FROM judged GROUP BY ALL HAVING distinct_values > 1
