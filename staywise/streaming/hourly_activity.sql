-- uses: event_times
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events
FROM user_activity_logs JOIN event_times USING (raw_timestamp)
WHERE event_time IS NOT NULL
GROUP BY ALL
