-- uses: utc_subscriptions, utc_customers
WITH started AS (
    SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, plan_tier, count(*) AS n
    FROM utc_subscriptions WHERE has_plan GROUP BY ALL
), compared AS (
    SELECT *, lag(n) OVER (PARTITION BY plan_tier ORDER BY month NULLS LAST) AS earlier,
           (SELECT count(*) FROM utc_customers WHERE date_trunc('month', churned_at) = month) AS gone
    FROM started
)
SELECT month, plan_tier, n AS new_subscriptions, earlier AS previous_month_subscriptions,
       CAST(sign(n - earlier) * ((20000 * abs(n - earlier) + earlier) // (2 * earlier)) * 0.01
            AS DECIMAL(28, 2)) AS mom_growth_percent,
       gone AS churned_customers,
       avg(gone) OVER (ORDER BY month NULLS LAST, plan_tier NULLS LAST ROWS 2 PRECEDING) AS rolling_3_month_churn,
       if(gone > 2 * rolling_3_month_churn, 'High Churn Alert', 'Normal') AS churn_flag
FROM compared
