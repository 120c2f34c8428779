-- uses: utc_customers, normalized_activity
SELECT customer_id, count(*) FILTER (event_date >= DATE '2025-03-04') AS recent_sessions,
       count(*) FILTER (event_date < DATE '2025-03-04') / 3 AS usual_sessions, max(event_date) AS last_active_on
FROM utc_customers JOIN normalized_activity USING (customer_id)
WHERE coalesce(churned_at >= TIMESTAMP '2025-04-01', true)
  AND event_date BETWEEN DATE '2024-12-10' AND DATE '2025-03-31'
GROUP BY customer_id
HAVING usual_sessions >= 10 AND recent_sessions < usual_sessions / 2
