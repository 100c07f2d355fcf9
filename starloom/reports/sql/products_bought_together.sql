WITH entries AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM oltp_order_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM entries) / (a.orders * b.orders) AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b HAVING orders_both > 1
