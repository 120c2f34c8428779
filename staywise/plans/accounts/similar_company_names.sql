-- uses: folded_identities
-- DuckDB counts edits in bytes, so each pair of names is respelled with one byte per code point.
WITH spelled AS (
    SELECT customer_id, domain, regexp_extract_all(name, '(?s).') AS letters
    FROM folded_identities WHERE name IS NOT NULL
), pairs AS (
    SELECT a.customer_id, b.customer_id AS match_id, a.letters AS own, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM spelled a JOIN spelled b ON a.domain = b.domain AND a.customer_id != b.customer_id
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
), measured AS (
    SELECT customer_id, match_id,
           CAST(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN own], ''),
                            array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')) AS INTEGER) AS edits
    FROM pairs
)
SELECT * FROM measured WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY edits, match_id) = 1
