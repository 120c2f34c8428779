-- uses: event_times
SELECT event_type, count(*) AS raw_rows,
       count(*) FILTER ((isfinite(session_duration) OR isinf(session_duration)) IS NOT TRUE) AS filled_durations,
       count(*) - count(event_time) AS unreadable_times, count(*) - count(DISTINCT identity) AS duplicates_removed,
       count(DISTINCT identity) FILTER (duration >= 86400) AS outliers_removed,
       count(DISTINCT identity) FILTER (duration < 86400) AS kept_rows
FROM (SELECT *, if(isfinite(session_duration) OR isinf(session_duration), session_duration, 0) AS duration,
             row(user_id, customer_id, event_time, duration) AS identity
      FROM product_events LEFT JOIN event_times USING (raw_timestamp))
GROUP BY event_type
