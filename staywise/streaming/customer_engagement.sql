-- uses: merge_customer_events
SELECT customer_id, count(event_type) AS session_count, avg(session_duration) AS avg_session_duration,
       bool_or(used_feature_x) AS used_feature_x, max(timestamp) AS last_event_at
FROM merge_customer_events
WHERE session_duration IS NOT NULL
GROUP BY customer_id
