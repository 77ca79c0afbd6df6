-- Groups of documents linked by 85 % shared four-word shingles, from all overlapping pairs.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS peer
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, peer) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.peer FROM reached JOIN links ON links.doc_id = reached.peer
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(peer) AS component_id,
       count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
