-- with: sold_lines
WITH years AS (
    SELECT unnest(range(min(year(order_date)) + 1, max(year(order_date)) + 1))::INTEGER AS order_year FROM sold_lines
), products AS (
    SELECT category, order_year, product_id,
           sum(sales) FILTER (year(order_date) < order_year) AS s0, sum(sales) FILTER (year(order_date) = order_year) AS s1,
           sum(quantity) FILTER (year(order_date) < order_year) AS q0,
           sum(quantity) FILTER (year(order_date) = order_year) AS q1
    FROM sold_lines JOIN years ON order_year - year(order_date) IN (0, 1) GROUP BY ALL
), split AS (
    SELECT *, (s0 * 100)::HUGEINT * (q1 - q0) AS scaled,
           CASE WHEN q0 > 0 AND q1 > 0
                THEN (sign(scaled) * (abs(scaled) // q0 + (2 * (abs(scaled) % q0) >= q0)::INTEGER))::BIGINT * 0.01
           END AS volume
    FROM products
), summed AS (
    SELECT category, order_year, sum(s0) AS prior_sales, sum(s1) AS total_sales, sum(volume) AS volume_effect,
           sum(s1 - s0 - volume) AS price_effect, sum(s1) FILTER (s0 IS NULL) AS new_effect,
           -sum(s0) FILTER (s1 IS NULL) AS lost_effect, sum(s1 - s0) FILTER (volume IS NULL) AS other_effect
    FROM split GROUP BY category, order_year
)
SELECT category, order_year, coalesce(COLUMNS('_sales|_effect'), 0)::DECIMAL(22, 2) FROM summed
