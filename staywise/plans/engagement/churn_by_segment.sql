-- uses: engagement_segments
SELECT segment, count(*) AS customers, count(*) FILTER (ended) AS ended_customers,
       count(churned_at) AS churned_customers, ended_customers / count(*) AS ended_rate,
       churned_customers / count(*) AS churn_rate
FROM engagement_segments
JOIN (SELECT CAST(customer_id AS VARCHAR) AS customer_id, churned_at,
             EXISTS (FROM subscriptions s WHERE s.customer_id = c.customer_id AND end_date IS NOT NULL) AS ended
      FROM customers c) USING (customer_id)
GROUP BY segment
