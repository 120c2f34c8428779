SELECT customer_id, CAST(sum(total_usd) AS DECIMAL(28, 2)) AS lifetime_value
FROM billing_invoices JOIN subscriptions USING (subscription_id)
WHERE customer_id IS NOT NULL AND total_usd IS NOT NULL
GROUP BY customer_id
