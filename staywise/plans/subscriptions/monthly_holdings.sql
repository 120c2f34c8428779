-- The subscription that each customer who has not churned holds at each month start through April 2025.
-- uses: utc_subscriptions, utc_customers
SELECT customer_id, churned_at, m, plan_id, has_plan, plan_tier
FROM (SELECT *, unnest(generate_series(date_trunc('month', created_at) + INTERVAL 1 MONTH,
                                       TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)) AS m
      FROM utc_subscriptions JOIN utc_customers USING (customer_id))
WHERE coalesce(churned_at >= m, true)
QUALIFY row_number() OVER (PARTITION BY customer_id, m ORDER BY created_at DESC, subscription_id DESC) = 1
