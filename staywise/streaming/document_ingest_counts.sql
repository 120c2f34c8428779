-- uses: export_documents
SELECT e.collection_name, count(*) AS lines, count(DISTINCT d.line_text) AS stored_documents,
       count(*) - count(d.line_text) AS quarantined_lines, count(d.line_text) - stored_documents AS repeated_lines
FROM document_exports e LEFT JOIN export_documents d USING (file_name, line_no)
GROUP BY e.collection_name
