-- What is left of each text without the 100-byte strings that start earlier too, byte by byte.
WITH places AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS digits, bytes[place:place + 99] AS passage
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM documents)
), judged AS (
    SELECT doc_id, place, digits,
           octet_length(passage) = 100 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (in_text ROWS 99 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) IS TRUE AS follows_removed
    FROM judged WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
