-- with: loadable_rows
WITH days AS (
    SELECT customer_id, customer_name, segment, order_date
    FROM loadable_rows QUALIFY row_pos = min(row_pos) OVER (PARTITION BY customer_id, order_date)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY customer_id, customer_name, segment ORDER BY order_date) AS run
    FROM days
), runs AS (
    SELECT customer_id, customer_name, segment, min(order_date) AS valid_from, count(*) AS order_days
    FROM islands GROUP BY customer_id, customer_name, segment, run
)
SELECT customer_id, customer_name, segment, valid_from, lead(valid_from) OVER w - 1 AS valid_to,
       (lead(valid_from) OVER w IS NULL)::INTEGER AS is_current,
       (row_number() OVER w)::INTEGER AS version_no, order_days
FROM runs WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
