-- uses: utc_subscriptions, utc_customers, utc_tickets
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH)) AS m
    FROM utc_tickets
), counted AS (
    SELECT CAST(m AS DATE) AS month,
           (SELECT count(*) FROM utc_tickets WHERE date_trunc('month', created_at) = m) AS tickets,
           (SELECT count(DISTINCT customer_id) FROM utc_tickets
            WHERE date_trunc('month', created_at) = m) AS ticketing_customers,
           (SELECT count(DISTINCT customer_id) FROM utc_customers JOIN utc_subscriptions USING (customer_id)
            WHERE date_trunc('month', created_at) <= m AND coalesce(churned_at >= m, true)) AS customer_base
    FROM months
)
SELECT *, tickets / nullif(customer_base, 0) AS tickets_per_customer,
       100 * (tickets - lag(tickets) OVER w) / nullif(lag(tickets) OVER w, 0) AS growth_pct
FROM counted
WINDOW w AS (ORDER BY month)
