-- uses: engagement_segments, utc_subscriptions
SELECT CAST(grouping(plan_name, status, segment) AS INTEGER) AS level, plan_name, status, segment,
       count(*) AS subscriptions, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT s.customer_id) FILTER (end_date IS NOT NULL) AS churned_customers,
       count(DISTINCT x.customer_id) AS feature_x_customers
FROM utc_subscriptions s
JOIN engagement_segments e ON e.customer_id = CAST(s.customer_id AS VARCHAR)
LEFT JOIN (SELECT DISTINCT customer_id FROM merge_customer_events WHERE used_feature_x) x
       ON x.customer_id = e.customer_id
GROUP BY CUBE (plan_name, status, segment)
