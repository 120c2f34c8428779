-- uses: monthly_holdings
SELECT *, churned / at_risk AS churn_rate,
       sum(churned) OVER w / sum(at_risk) OVER w AS rolling_rate,
       if(churned * sum(at_risk) OVER w > 2 * at_risk * sum(churned) OVER w, 'High Churn Alert', 'Normal') AS churn_flag
FROM (SELECT CAST(m AS DATE) AS month, plan_tier, count(*) AS at_risk,
             count(*) FILTER (date_trunc('month', churned_at) = m) AS churned
      FROM monthly_holdings WHERE m <= TIMESTAMP '2025-03-01' GROUP BY ALL)
WINDOW w AS (PARTITION BY plan_tier ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
