-- uses: engagement_segments, utc_subscriptions
SELECT segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (event_type = 'feature_x_used') AS feature_x_customers,
       count(DISTINCT customer_id) FILTER (ended) AS churned_customers,
       count(timestamp) AS events, avg(session_duration) AS avg_duration
FROM engagement_segments
JOIN (SELECT CAST(customer_id AS VARCHAR) AS customer_id, count(end_date) > 0 AS ended FROM utc_subscriptions
      WHERE plan_tier IN ('pro', 'enterprise') AND status = 'active' GROUP BY 1) USING (customer_id)
LEFT JOIN (FROM clean_product_events
           WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') USING (customer_id)
WHERE segment IN ('Medium Engagement', 'High Engagement')
GROUP BY segment
