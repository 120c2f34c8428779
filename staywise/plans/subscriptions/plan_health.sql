-- uses: utc_subscriptions, utc_tickets
WITH in_force AS (
    SELECT *, (SELECT count(*) FROM utc_tickets t
               WHERE t.customer_id = s.customer_id AND t.created_at >= TIMESTAMP '2024-09-30') AS tickets
    FROM utc_subscriptions s
    WHERE has_plan AND status = 'active'
)
SELECT plan_name,
       count(DISTINCT customer_id) AS active_customers,
       CAST(sum(price * greatest(tickets, 1)) AS DOUBLE)
           / sum(greatest(tickets, 1)) FILTER (price IS NOT NULL) AS avg_monthly_revenue,
       sum(tickets) / nullif(active_customers, 0) AS tickets_per_customer
FROM in_force
GROUP BY plan_name
ORDER BY plan_name NULLS LAST
