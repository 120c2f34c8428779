SELECT 'subscription_without_customer' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (NOT EXISTS (FROM customers c WHERE c.customer_id = s.customer_id)) AS violations
FROM subscriptions s
UNION ALL
SELECT 'subscription_without_plan', count(*),
       count(*) FILTER (NOT EXISTS (FROM plans p WHERE p.plan_id = s.plan_id))
FROM subscriptions s
UNION ALL
SELECT 'invoice_without_subscription', count(*),
       count(*) FILTER (NOT EXISTS (FROM subscriptions s WHERE s.subscription_id = i.subscription_id))
FROM billing_invoices i
UNION ALL
SELECT 'ticket_without_customer', count(*),
       count(*) FILTER (NOT EXISTS (FROM customers c WHERE c.customer_id = t.customer_id))
FROM support_tickets t
UNION ALL
SELECT 'member_without_customer', count(*),
       count(*) FILTER (NOT EXISTS (FROM customers c WHERE c.customer_id = m.customer_id))
FROM team_members m
UNION ALL
SELECT 'customer_without_subscription', count(*),
       count(*) FILTER (NOT EXISTS (FROM subscriptions s WHERE s.customer_id = c.customer_id))
FROM customers c
UNION ALL
SELECT 'subscription_without_invoice', count(*),
       count(*) FILTER (NOT EXISTS (FROM billing_invoices i WHERE i.subscription_id = s.subscription_id))
FROM subscriptions s
UNION ALL
SELECT 'subscription_ends_before_start', count(*),
       count(*) FILTER (end_date < start_date)
FROM subscriptions
UNION ALL
SELECT 'subscription_with_twin', count(*),
       count(*) FILTER (EXISTS (FROM subscriptions o WHERE o.customer_id = s.customer_id
                                 AND o.created_at = s.created_at AND o.subscription_id != s.subscription_id))
FROM subscriptions s
