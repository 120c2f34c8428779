-- uses: weekly_sessions, feature_retention_7d, onboarding_funnel, top_engaged_free_customers
SELECT 'weekly_sessions' AS report, count(*) AS row_count FROM weekly_sessions
UNION ALL SELECT 'feature_retention_7d', count(*) FROM feature_retention_7d
UNION ALL SELECT 'onboarding_funnel', count(*) FROM onboarding_funnel
UNION ALL SELECT 'top_engaged_free_customers', count(*) FROM top_engaged_free_customers
