-- uses: normalized_activity
WITH uses AS (
    SELECT DISTINCT customer_id, event_type AS feature, CAST(date_trunc('month', event_date) AS DATE) AS month,
           min(month) OVER (PARTITION BY customer_id, event_type) AS first_month
    FROM normalized_activity WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT feature, month, count(*) AS using_customers, count(*) FILTER (month = first_month) AS new_adopters,
       (SELECT count(DISTINCT customer_id) FROM uses o
        WHERE o.feature = u.feature AND o.month <= u.month) AS cumulative_adopters,
       count(*) / (SELECT count(DISTINCT customer_id) FROM uses o WHERE o.month = u.month) AS adoption_rate
FROM uses u
WHERE feature != ''
GROUP BY feature, month
