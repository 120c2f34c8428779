SELECT customer_id, count(*) AS engagement_score
FROM user_activity_logs
WHERE plan_tier = 'free'
GROUP BY customer_id
ORDER BY engagement_score DESC, customer_id NULLS LAST
LIMIT 20
