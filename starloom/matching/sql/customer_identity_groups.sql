WITH RECURSIVE visits AS (
    SELECT DISTINCT customer_id, lower(trim(customer_name, ' ')) AS name, city, state, country
    FROM oltp_customers JOIN oltp_orders USING (customer_id) JOIN oltp_locations USING (location_id)
), neighbours AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other, a.name AS x, b.name AS y,
           greatest(length(a.name), length(b.name)) AS longest
    FROM visits a JOIN visits b USING (city, state, country)
    WHERE abs(length(a.name) - length(b.name)) <= 1
), links AS (
    -- One edit apart: equal before some position, and equal after it, counted from the end.
    SELECT customer_id, other FROM neighbours
    WHERE x = y OR list_bool_or(list_transform(range(longest), lambda i:
        left(x, i) = left(y, i) AND right(x, longest - i - 1) = right(y, longest - i - 1)))
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM oltp_customers
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
