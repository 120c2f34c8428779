-- uses: utc_subscriptions
WITH totals AS (
    SELECT customer_id, plan_tier, CAST(sum(total_usd) * 100 AS HUGEINT) AS cents
    FROM billing_invoices JOIN utc_subscriptions USING (subscription_id)
    WHERE has_plan GROUP BY ALL
), compared AS (
    SELECT *, sum(cents) OVER tier AS base, cents * count(cents) OVER tier - base AS excess
    FROM totals WINDOW tier AS (PARTITION BY plan_tier)
)
SELECT customer_id, plan_tier, CAST(CAST(cents AS BIGINT) * 0.01 AS DECIMAL(28, 2)) AS lifetime_value,
       rank() OVER (PARTITION BY plan_tier ORDER BY cents DESC NULLS FIRST) AS rank_in_tier,
       CAST(CAST(sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // nullif(2 * abs(base), 0)) AS BIGINT)
            * 0.01 AS DECIMAL(28, 2)) AS pct_diff_from_tier_avg
FROM compared
