SELECT a.customer_id, a.subscription_id AS subscription_1, b.subscription_id AS subscription_2,
       greatest(a.start_date, b.start_date) AS first_day,
       CAST(least(a.end_date, b.end_date, DATE '2025-04-01') - first_day AS INTEGER) AS overlap_days
FROM subscriptions a
JOIN subscriptions b ON a.customer_id = b.customer_id AND a.subscription_id < b.subscription_id
WHERE a.start_date IS NOT NULL AND b.start_date IS NOT NULL AND overlap_days > 0
