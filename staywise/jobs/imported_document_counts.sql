-- uses: export_documents
SELECT table_name, (SELECT count(*) FROM export_documents WHERE collection_name = table_name) AS row_count
FROM (VALUES ('user_activity_logs'), ('product_events')) AS collections (table_name)
