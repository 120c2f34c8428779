-- The export lines that are one JSON object.
SELECT * FROM document_exports WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
