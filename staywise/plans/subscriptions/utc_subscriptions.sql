-- Subscriptions with UTC wall-clock times and, where the plan is known, its columns.
SELECT s.* REPLACE (make_timestamp(epoch_us(s.created_at)) AS created_at),
       p.plan_id IS NOT NULL AS has_plan, p.plan_name, p.plan_tier, p.monthly_price_usd AS price
FROM subscriptions s LEFT JOIN plans p ON p.plan_id = s.plan_id
