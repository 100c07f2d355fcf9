WITH chained AS (
    SELECT *, lead(customer_key) OVER w AS next_customer_key, lead(valid_from) OVER w AS next_from
    FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
), judged AS (
    SELECT customer_key, customer_id, next_customer_key,
           valid_to < valid_from AS inverted,
           next_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= next_from) AS overlap,
           next_from > valid_to + 1 AS gap,
           is_current != if(next_from IS NULL, 1, 0) AS wrong_flag
    FROM chained
)
SELECT customer_key, problem, customer_id, next_customer_key
FROM judged UNPIVOT (found FOR problem IN (inverted, overlap, gap, wrong_flag))
WHERE found
