-- uses: normalized_activity
WITH audiences AS (
    SELECT event_type AS feature, list(DISTINCT user_id) AS users
    FROM normalized_activity WHERE user_id IS NOT NULL AND event_type != '' GROUP BY event_type
)
SELECT a.feature AS feature_1, b.feature AS feature_2, len(list_intersect(a.users, b.users)) AS users_both,
       len(list_distinct(a.users || b.users)) AS users_either, users_both / users_either AS jaccard
FROM audiences a JOIN audiences b ON a.feature < b.feature
