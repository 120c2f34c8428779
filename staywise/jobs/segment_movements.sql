-- uses: engagement_segments, utc_subscriptions
WITH earlier_events AS (
    SELECT DISTINCT user_id, customer_id AS id_text, event_type, event_time,
           if(isfinite(session_duration) OR isinf(session_duration), session_duration, 0) AS duration
    FROM product_events LEFT JOIN event_times USING (raw_timestamp)
    WHERE received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AND duration < 86400
), earlier AS (
    SELECT CAST(s.customer_id AS VARCHAR) AS customer_id,
           least(3, 3 * (row_number() OVER (ORDER BY count(event_type), CAST(s.customer_id AS VARCHAR)) - 1)
                    // greatest(count(*) OVER () - 1, 1) + 1) AS bucket
    FROM utc_subscriptions s JOIN customers USING (customer_id)
    LEFT JOIN earlier_events ON id_text = CAST(s.customer_id AS VARCHAR)
    WHERE created_at < TIMESTAMP '2025-03-01'
    GROUP BY s.customer_id
)
SELECT customer_id, session_count, segment, labels[bucket] AS previous_segment,
       CASE sign(list_position(labels, segment) - bucket) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same'
            ELSE 'new' END AS movement
FROM (SELECT *, ['Low Engagement', 'Medium Engagement', 'High Engagement'] AS labels FROM engagement_segments)
LEFT JOIN earlier USING (customer_id)
