-- The value of 2^12 months, reached by doubling the horizon; what lies beyond is below rounding error.
-- uses: monthly_holdings
WITH RECURSIVE steps AS (
    SELECT h.plan_id, n.plan_id AS next_plan_id
    FROM monthly_holdings h
    LEFT JOIN monthly_holdings n ON n.customer_id = h.customer_id AND n.m = h.m + INTERVAL 1 MONTH AND n.has_plan
    WHERE h.has_plan AND h.m <= TIMESTAMP '2025-03-01'
), powers (doublings, source, target, weight) AS (
    -- The null plan is a till that collects the prices and keeps them.
    (SELECT 0, plan_id, next_plan_id, 0.99e0 * count(*) / sum(count(*)) OVER (PARTITION BY plan_id)
     FROM steps GROUP BY plan_id, next_plan_id QUALIFY next_plan_id IS NOT NULL
     UNION ALL SELECT 0, plan_id, NULL, coalesce(monthly_price_usd, 0) FROM plans
     UNION ALL SELECT 0, NULL, NULL, 1)
    UNION ALL
    SELECT a.doublings + 1, a.source, b.target, sum(a.weight * b.weight)
    FROM powers a JOIN powers b ON a.target IS NOT DISTINCT FROM b.source
    WHERE a.doublings < 12 GROUP BY ALL
)
SELECT plan_id, (SELECT count(*) FROM steps s WHERE s.plan_id = p.plan_id) AS customer_months,
       (SELECT avg(if(next_plan_id IS NULL, 1, 0)) FROM steps s WHERE s.plan_id = p.plan_id) AS exit_rate,
       weight AS expected_value
FROM plans p JOIN powers ON source = plan_id AND target IS NULL AND doublings = 12
