-- with: offences
SELECT row_pos, order_id, min(kind) AS reason, string_agg(column_name, ',' ORDER BY place) AS bad_columns
FROM offences JOIN extract_rows USING (row_pos)
GROUP BY ALL
