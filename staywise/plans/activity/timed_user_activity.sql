-- uses: normalized_activity
SELECT * FROM normalized_activity WHERE user_id IS NOT NULL AND event_time IS NOT NULL
