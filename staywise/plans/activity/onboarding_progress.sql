-- uses: stages_reached
SELECT user_id, min(reached_at) AS signup_at, max(stage_index) AS stage_index, arg_max(stage, stage_index) AS stage,
       max(reached_at) AS reached_at
FROM stages_reached JOIN onboarding_stages USING (stage_index)
GROUP BY user_id
