-- The customers at risk on 2024-10-01 with what they were invoiced in the six months before and after.
-- uses: utc_customers, utc_subscriptions
SELECT customer_id,
       coalesce(sum(total_usd) FILTER (invoice_date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30'), 0) AS past_value,
       coalesce(sum(total_usd) FILTER (invoice_date BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'), 0) AS actual_value
FROM utc_customers JOIN utc_subscriptions USING (customer_id) LEFT JOIN billing_invoices USING (subscription_id)
WHERE coalesce(churned_at >= TIMESTAMP '2024-10-01', true)
GROUP BY customer_id
HAVING min(created_at) < TIMESTAMP '2024-10-01'
