-- Links and classes by counting the five-word shingles that each two documents share.
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS held
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents) WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(held) AS size, unnest(held) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, min(reached) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
