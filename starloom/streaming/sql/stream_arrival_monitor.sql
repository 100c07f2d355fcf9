-- with: quarantine_extract
SELECT window_start, count(*) AS rows_received, count(DISTINCT arrived_at) AS deliveries,
       count(*) FILTER (reason = 'bad_date') AS bad_date_rows,
       count(*) FILTER (reason != 'bad_date') AS other_rejects, count(reason) / count(*) AS reject_share
FROM (SELECT row_pos, arrived_at, arrived_at::DATE - unnest(range(7))::INTEGER AS window_start
      FROM extract_rows)
LEFT JOIN quarantine_extract USING (row_pos)
GROUP BY ALL
