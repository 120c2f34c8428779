-- uses: normalized_activity
SELECT customer_id, CAST(isoyear(event_date) AS INTEGER) AS year, CAST(week(event_date) AS INTEGER) AS week,
       count(*) AS sessions, coalesce(quantile_cont(duration, 0.25), 0) AS p25,
       coalesce(quantile_cont(duration, 0.5), 0) AS p50, coalesce(quantile_cont(duration, 0.75), 0) AS p75
FROM (SELECT *, if(isfinite(session_duration_sec), session_duration_sec, NULL) AS duration FROM normalized_activity)
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
