-- The classes that a Jaccard similarity of 0.9 in three-word shingles connects.
-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           translate(array_to_string(unnest([words[place:place + 2] FOR place IN range(1, greatest(len(words) - 1, 2))]), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM document_words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM document_words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
