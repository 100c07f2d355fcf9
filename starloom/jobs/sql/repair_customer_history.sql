-- with: order_line_join, dim_product, point_in_time_lookup
WITH kept AS (
    SELECT * FROM customer_versions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY (valid_to < valid_from) IS TRUE, customer_key) = 1
), mended AS (
    SELECT customer_key, customer_id,
           if(lag(valid_from) OVER w IS NULL,
              least(valid_from, (SELECT min(order_date) FROM oltp_orders o WHERE o.customer_id = kept.customer_id)),
              valid_from) AS first_day,
           lead(valid_from) OVER w - 1 AS last_day, (lead(valid_from) OVER w IS NULL)::INTEGER AS flag
    FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), lines AS (
    SELECT order_id, customer_id, order_date FROM order_line_join SEMI JOIN dim_product USING (product_id)
)
SELECT v.customer_key, v.customer_id, first_day AS valid_from, last_day AS valid_to, flag AS is_current,
       CASE WHEN flag IS NULL THEN 'removed'
            WHEN first_day = v.valid_from AND last_day IS NOT DISTINCT FROM v.valid_to AND flag = v.is_current
            THEN 'unchanged' ELSE 'updated' END AS action,
       (SELECT count(*) FROM lines JOIN point_in_time_lookup p USING (order_id)
        WHERE p.customer_key = v.customer_key) AS facts_before,
       (SELECT count(*) FROM lines l WHERE l.customer_id = v.customer_id
           AND order_date BETWEEN first_day AND coalesce(last_day, 'infinity')) AS facts_after
FROM customer_versions v LEFT JOIN mended m ON m.customer_key = v.customer_key
