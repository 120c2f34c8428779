-- The customers at risk on 2025-01-01, their behaviour in the 90 days before, and whether they churned.
-- uses: utc_customers, utc_subscriptions, utc_tickets, normalized_activity
WITH sessions AS (
    SELECT customer_id, event_type FROM normalized_activity
    WHERE event_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
), tickets AS (
    SELECT customer_id FROM utc_tickets WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
)
SELECT customer_id, coalesce(churned_at < TIMESTAMP '2025-04-01', false) AS churned,
       ln(1 + (SELECT count(*) FROM sessions s WHERE s.customer_id = c.customer_id)) AS log_sessions,
       ln(1 + (SELECT count(*) FROM tickets t WHERE t.customer_id = c.customer_id)) AS log_tickets,
       CAST(EXISTS (FROM sessions s WHERE s.customer_id = c.customer_id AND event_type = 'feature_x_used')
            AS DOUBLE) AS used_feature_x
FROM utc_customers c
WHERE coalesce(churned_at >= TIMESTAMP '2025-01-01', true)
  AND customer_id IN (SELECT customer_id FROM utc_subscriptions WHERE created_at < TIMESTAMP '2025-01-01')
