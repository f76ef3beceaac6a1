WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 4], ' ') FOR n IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
