-- uses: utc_customers, normalized_activity
WITH active AS (
    SELECT user_id FROM normalized_activity WHERE event_date BETWEEN DATE '2025-03-04' AND DATE '2025-03-31'
)
SELECT *, active_seats / seats AS utilization
FROM (SELECT customer_id, count(*) AS seats, count(*) FILTER (member_id IN (FROM active)) AS active_seats
      FROM utc_customers JOIN team_members USING (customer_id)
      WHERE coalesce(churned_at >= TIMESTAMP '2025-04-01', true)
      GROUP BY customer_id)
