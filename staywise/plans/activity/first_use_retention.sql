-- uses: feature_days
SELECT feature, count(*) AS users, count(*) FILTER (event_date <= DATE '2025-03-24') AS eligible_users,
       count(*) FILTER (event_date <= DATE '2025-03-24' AND comes_back) AS retained_users,
       retained_users / nullif(eligible_users, 0) AS retention_rate
FROM (FROM feature_days QUALIFY event_date = min(event_date) OVER (PARTITION BY feature, user_id))
GROUP BY feature
