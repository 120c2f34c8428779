-- The words that no window of 20 covers which also starts earlier.
-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM document_words
), windows AS (
    SELECT doc_id, place, array_to_string(list(word) OVER ahead, ' ') AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
