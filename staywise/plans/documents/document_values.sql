-- Each top-level field of each document, read in every way that a column may ask for.
-- uses: export_documents
WITH entries AS (
    SELECT file_name, line_no, collection_name, key, e.value, e.type, e.value ->> '$' AS text
    FROM export_documents, json_each(line_text) e
)
SELECT *, if(type = 'VARCHAR', text, NULL) AS as_string,
       CASE WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text
            WHEN type = 'DOUBLE' AND TRY_CAST(text AS DOUBLE) % 1 = 0
            THEN CAST(TRY_CAST(TRY_CAST(text AS DOUBLE) AS HUGEINT) AS VARCHAR) END AS as_identifier,
       TRY_CAST(regexp_extract(as_identifier, '^-?[0-9]+$') AS BIGINT) AS as_integer,
       if(type = 'DOUBLE' OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'),
          TRY_CAST(text AS DOUBLE), NULL) AS as_number,
       if(json_type(value, '$."$date"') = 'VARCHAR', value ->> '$."$date"', as_identifier) AS as_time_text,
       if(json_type(value, '$."$oid"') = 'VARCHAR', value ->> '$."$oid"', NULL) AS as_object_id
FROM entries
