-- uses: document_values
SELECT collection_name, key AS field_name,
       CASE WHEN type IS NULL THEN 'absent' WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS documents, count(*) / sum(count(*)) OVER (PARTITION BY collection_name, key) AS share
FROM export_documents
JOIN (SELECT DISTINCT collection_name, key FROM document_values) USING (collection_name)
LEFT JOIN document_values USING (collection_name, file_name, line_no, key)
GROUP BY 1, 2, 3
