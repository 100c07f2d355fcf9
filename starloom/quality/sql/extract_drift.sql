-- with: sold_lines, loadable_rows
WITH sides AS (
    SELECT 1 AS old, 0 AS new, * FROM sold_lines UNION ALL BY NAME SELECT 0 AS old, 1 AS new, * FROM loadable_rows
), labels AS (
    SELECT column_name, cell, sum(old) AS old, sum(new) AS new
    FROM sides UNPIVOT (cell FOR column_name IN (ship_mode, order_priority, segment, market, country, category, sub_category))
    GROUP BY ALL
), numbers AS (
    SELECT column_name, cell, sum(old) AS old, sum(new) AS new
    FROM (SELECT old, new, COLUMNS('^(sales|quantity|discount|profit|shipping_cost)$')::DECIMAL(12, 2) FROM sides)
    UNPIVOT (cell FOR column_name IN (sales, quantity, discount, profit, shipping_cost))
    GROUP BY ALL
)
SELECT column_name, sum(gap) / 2 AS distance, sum(if(old = 0, new, 0))::BIGINT AS unseen_rows
FROM (SELECT *, abs(old / sum(old) OVER whole - new / sum(new) OVER whole) AS gap
      FROM labels WINDOW whole AS (PARTITION BY column_name))
GROUP BY ALL
UNION ALL
SELECT column_name, max(gap), sum(if(cell BETWEEN lowest AND highest, 0, new))::BIGINT
FROM (SELECT *, abs(sum(old) OVER so_far / sum(old) OVER whole - sum(new) OVER so_far / sum(new) OVER whole) AS gap,
             min(cell) FILTER (old > 0) OVER whole AS lowest, max(cell) FILTER (old > 0) OVER whole AS highest
      FROM numbers WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY cell))
GROUP BY ALL
