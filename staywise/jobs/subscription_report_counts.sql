-- uses: plan_health, ltv_rank_in_tier, downgrades_after_tickets, subscription_growth_and_churn, duplicate_accounts
SELECT 'plan_health' AS report, count(*) AS row_count FROM plan_health
UNION ALL SELECT 'ltv_rank_in_tier', count(*) FROM ltv_rank_in_tier
UNION ALL SELECT 'downgrades_after_tickets', count(*) FROM downgrades_after_tickets
UNION ALL SELECT 'subscription_growth_and_churn', count(*) FROM subscription_growth_and_churn
UNION ALL SELECT 'duplicate_accounts', count(*) FROM duplicate_accounts
