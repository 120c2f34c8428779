SELECT * FROM subscriptions WHERE subscription_id NOT IN (SELECT subscription_id FROM subscription_changes)
UNION ALL
SELECT subscription_id, customer_id, plan_id, status, created_at, start_date, end_date
FROM subscription_changes
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_id DESC) = 1 AND change_kind != 'delete'
