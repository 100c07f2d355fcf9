-- with: failed_lookups
SELECT reason, count(*) AS skipped_rows, min(row_pos) AS first_row_pos
FROM (SELECT row_pos, unnest(misses) AS reason FROM failed_lookups) GROUP BY ALL
