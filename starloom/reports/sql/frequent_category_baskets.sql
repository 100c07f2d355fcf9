WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, category_name || '/' || sub_category AS label
    FROM oltp_order_lines JOIN oltp_products USING (product_id) JOIN oltp_categories USING (category_id)
), total AS (
    SELECT count(DISTINCT order_id) FROM entries
), found(order_id, labels) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM entries
    UNION ALL
    SELECT order_id, list_append(labels, label)
    FROM found JOIN entries USING (order_id)
    WHERE len(labels) = 0 OR label > labels[-1]
    QUALIFY count(*) OVER (PARTITION BY labels, label) >= greatest(5, 0.002 * (FROM total))
)
SELECT array_to_string(f.labels, '|') AS labels, len(f.labels)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (FROM total) AS support
FROM found f WHERE len(f.labels) > 0 GROUP BY f.labels
