-- uses: segment_summary, churn_by_feature_use, daily_activity_patterns, duration_by_segment, dashboard_filter_totals
SELECT 'segment_summary' AS report, count(*) AS row_count FROM segment_summary
UNION ALL SELECT 'churn_by_feature_use', count(*) FROM churn_by_feature_use
UNION ALL SELECT 'daily_activity_patterns', count(*) FROM daily_activity_patterns
UNION ALL SELECT 'duration_by_segment', count(*) FROM duration_by_segment
UNION ALL SELECT 'dashboard_filter_totals', count(*) FROM dashboard_filter_totals
