-- uses: document_values
SELECT file_name, line_no, max(as_object_id) FILTER (key = '_id') AS doc_id,
       max(as_identifier) FILTER (key = 'customer_id') AS customer_id,
       max(as_identifier) FILTER (key = 'customerId') AS customerid,
       max(as_integer) FILTER (key = 'member_id') AS member_id, max(as_integer) FILTER (key = 'userId') AS userid,
       max(as_time_text) FILTER (key = 'timestamp') AS raw_timestamp,
       max(as_string) FILTER (key = 'event_type') AS event_type,
       max(as_number) FILTER (key = 'session_duration_sec') AS session_duration_sec,
       max(as_string) FILTER (key = 'plan_tier') AS plan_tier
FROM export_documents d LEFT JOIN document_values USING (file_name, line_no)
WHERE d.collection_name = 'user_activity_logs'
GROUP BY file_name, line_no
