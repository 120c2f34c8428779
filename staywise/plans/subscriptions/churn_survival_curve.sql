-- uses: utc_subscriptions, utc_customers
WITH tenures AS (
    SELECT plan_tier AS first_tier, coalesce(churned_at < TIMESTAMP '2025-04-01', false) AS churns,
           if(churns, CAST(churned_at AS DATE), DATE '2025-03-31') - CAST(created_at AS DATE) AS tenure
    FROM utc_subscriptions JOIN utc_customers USING (customer_id)
    WHERE created_at < TIMESTAMP '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, subscription_id) = 1
), steps AS (
    SELECT first_tier, CAST(tenure AS INTEGER) AS tenure_days,
           (SELECT count(*) FROM tenures o
            WHERE o.first_tier IS NOT DISTINCT FROM t.first_tier AND o.tenure >= t.tenure) AS at_risk,
           count(*) AS churned
    FROM tenures t WHERE churns AND tenure >= 0 GROUP BY first_tier, tenure
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY first_tier ORDER BY tenure_days) AS survival
FROM steps
