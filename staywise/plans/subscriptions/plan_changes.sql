-- uses: utc_subscriptions
SELECT later.subscription_id, earlier.subscription_id AS previous_subscription_id, later.customer_id,
       later.created_at AS changed_at, earlier.plan_name AS previous_plan, later.plan_name AS current_plan,
       CAST(later.price - earlier.price AS DECIMAL(28, 2)) AS price_change,
       CASE sign(price_change) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'lateral'
            ELSE 'unknown' END AS direction
FROM utc_subscriptions later
JOIN utc_subscriptions earlier ON earlier.customer_id = later.customer_id AND earlier.created_at < later.created_at
QUALIFY rank() OVER (PARTITION BY later.subscription_id ORDER BY earlier.created_at DESC) = 1
