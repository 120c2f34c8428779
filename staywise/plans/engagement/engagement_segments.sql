-- uses: merge_customer_events
SELECT customer_id, count(event_type) AS session_count, avg(session_duration) AS avg_session_duration,
       ['Low Engagement', 'Medium Engagement', 'High Engagement'][
           least(3, 3 * (row_number() OVER (ORDER BY count(event_type), customer_id) - 1)
                    // greatest(count(*) OVER () - 1, 1) + 1)] AS segment
FROM merge_customer_events
GROUP BY customer_id
