-- uses: engagement_segments, utc_subscriptions, utc_tickets
SELECT customer_id, company_name, contact_email, CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS monthly_revenue,
       (SELECT count(*) FROM utc_tickets t
        WHERE t.customer_id = c.customer_id AND t.created_at >= TIMESTAMP '2025-03-01') AS recent_tickets,
       (SELECT max(timestamp) FROM clean_product_events e
        WHERE e.customer_id = CAST(c.customer_id AS VARCHAR)) AS last_event_at
FROM customers c JOIN utc_subscriptions USING (customer_id)
WHERE churned_at IS NULL AND status = 'active'
  AND CAST(customer_id AS VARCHAR) IN (SELECT customer_id FROM engagement_segments WHERE segment = 'Low Engagement')
GROUP BY c.customer_id, company_name, contact_email
