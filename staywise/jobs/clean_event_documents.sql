-- uses: document_values
WITH typed AS (
    SELECT max(as_integer) FILTER (key = 'user_id') AS user_id,
           max(as_identifier) FILTER (key = 'customer_id') AS customer_id,
           max(as_string) FILTER (key = 'event_type') AS event_type,
           max(as_time_text) FILTER (key = 'timestamp') AS sent,
           coalesce(max(as_number) FILTER (key = 'session_duration'), 0) AS session_duration
    FROM export_documents d LEFT JOIN document_values USING (file_name, line_no)
    WHERE d.collection_name = 'product_events'
    GROUP BY file_name, line_no
)
SELECT DISTINCT user_id, customer_id, event_type,
       CASE WHEN regexp_full_match(sent, '[0-9]{1,13}') THEN make_timestamp(TRY_CAST(sent AS BIGINT) * 1000)
            WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?)?')
            THEN TRY_CAST(sent AS TIMESTAMP)
            WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?[+-]\d\d:[0-5]\d')
            THEN make_timestamp(epoch_us(TRY_CAST(sent AS TIMESTAMPTZ))) END AS timestamp,
       session_duration
FROM typed
WHERE session_duration < 86400
