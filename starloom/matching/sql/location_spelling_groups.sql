-- with: loadable_rows
WITH spelt AS (
    SELECT city, state, country, market, count(*) AS row_count, min(row_pos) AS first_row_pos,
           list_transform([city, state, country, market],
                          lambda name: rtrim(strip_accents(lower(name)), ' ')) AS folded
    FROM loadable_rows GROUP BY city, state, country, market
)
SELECT city, state, country, market, row_count, count(*) OVER (PARTITION BY folded) AS spellings,
       first(city) OVER (PARTITION BY folded ORDER BY row_count DESC, first_row_pos) AS preferred_city
FROM spelt QUALIFY spellings > 1
