-- uses: stages_reached
SELECT stage_index, stage, users,
       coalesce(100 * (lag(users) OVER w - users) / nullif(lag(users) OVER w, 0), 0) AS drop_off_pct, median_seconds
FROM (SELECT stage_index, stage, count(user_id) AS users, median(seconds) AS median_seconds
      FROM onboarding_stages LEFT JOIN stages_reached USING (stage_index) GROUP BY ALL)
WINDOW w AS (ORDER BY stage_index)
