-- The counts behind the fixed quality rules.
-- uses: document_words
WITH triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[at_word:at_word + 2] FOR at_word IN range(1, len(words) - 1)]) AS triple
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
