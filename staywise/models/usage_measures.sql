-- uses: normalized_activity
SELECT customer_id, count(*) AS sessions, count(DISTINCT event_date) AS active_days,
       count(DISTINCT nullif(event_type, '')) AS features
FROM normalized_activity
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY customer_id
