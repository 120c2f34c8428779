-- uses: utc_subscriptions
SELECT customer_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
FROM utc_subscriptions
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY customer_id
