-- uses: onboarding_stages
SELECT *,
       coalesce(100 * (lag(event_count) OVER w - event_count) / nullif(lag(event_count) OVER w, 0), 0) AS drop_off_pct
FROM (SELECT *, (SELECT count(*) FROM user_activity_logs WHERE event_type = stage) AS event_count
      FROM onboarding_stages)
WINDOW w AS (ORDER BY stage_index)
ORDER BY stage_index
