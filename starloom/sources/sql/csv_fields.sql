-- The archived records decoded from Latin-1 and split into unquoted fields.
WITH decoded AS (
    SELECT file_name, record_pos, record_pos = min(record_pos) OVER (PARTITION BY file_name) AS is_header,
           coalesce(array_to_string(list_transform(regexp_extract_all(hex(record_bytes), '..'),
                                                   lambda code: chr(('0x' || code)::INTEGER)), ''), '') AS record
    FROM extract_csv
)
SELECT file_name, is_header, row_number() OVER (PARTITION BY file_name ORDER BY record_pos) - 1 AS record_no,
       list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
FROM decoded WHERE is_header OR record != ''
