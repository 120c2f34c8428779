-- uses: merge_customer_events
SELECT used_feature_x, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (churned) AS churned_customers,
       churned_customers / count(DISTINCT customer_id) AS churn_rate
FROM merge_customer_events
GROUP BY used_feature_x
