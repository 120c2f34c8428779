-- uses: normalized_activity, utc_subscriptions
SELECT event_tier, held_tier, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM (SELECT a.customer_id, a.plan_tier AS event_tier, s.plan_tier AS held_tier
      FROM normalized_activity a
      LEFT JOIN utc_subscriptions s ON s.customer_id = a.customer_id AND s.created_at <= a.event_time
      WHERE a.customer_id IS NOT NULL AND a.event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY s.created_at DESC, s.subscription_id DESC) = 1)
GROUP BY ALL
