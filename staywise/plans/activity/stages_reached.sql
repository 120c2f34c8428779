-- When each user reaches each onboarding stage in order, and how many seconds that step took.
-- uses: timed_user_activity, onboarding_stages
WITH RECURSIVE steps AS (
    SELECT user_id, 1 AS stage_index, min(event_time) AS reached_at, CAST(NULL AS DOUBLE) AS seconds
    FROM timed_user_activity WHERE event_type = 'signup' GROUP BY user_id
    UNION ALL
    SELECT s.user_id, o.stage_index, min(event_time), (epoch_us(min(event_time)) - epoch_us(s.reached_at)) / 1e6
    FROM steps s
    JOIN onboarding_stages o ON o.stage_index = s.stage_index + 1
    JOIN timed_user_activity a ON a.user_id = s.user_id AND a.event_type = o.stage AND a.event_time >= s.reached_at
    GROUP BY s.user_id, o.stage_index, s.reached_at
)
SELECT * FROM steps
