-- uses: utc_subscriptions, customer_values, normalized_activity
SELECT customer_id, churned_at IS NOT NULL AS churned,
       (SELECT count(*) FROM subscriptions s WHERE s.customer_id = c.customer_id) AS subscriptions,
       (SELECT plan_tier FROM utc_subscriptions s WHERE s.customer_id = c.customer_id
        ORDER BY created_at DESC NULLS LAST, subscription_id DESC LIMIT 1) AS latest_tier,
       coalesce(lifetime_value, 0) AS lifetime_value,
       (SELECT count(*) FROM support_tickets t WHERE t.customer_id = c.customer_id) AS tickets,
       (SELECT count(*) FROM team_members m WHERE m.customer_id = c.customer_id) AS members,
       coalesce(sessions, 0) AS sessions, coalesce(active_days, 0) AS active_days, last_active_at
FROM customers c
LEFT JOIN customer_values USING (customer_id)
LEFT JOIN (SELECT customer_id, count(event_time) AS sessions, count(DISTINCT event_date) AS active_days,
                  max(event_time) AS last_active_at
           FROM normalized_activity GROUP BY customer_id) USING (customer_id)
