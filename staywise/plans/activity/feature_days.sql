-- Each day on which a user uses a feature, and whether they use it again within seven days.
-- uses: timed_user_activity
WITH days AS (
    SELECT DISTINCT event_type AS feature, user_id, event_date FROM timed_user_activity WHERE event_type != ''
)
SELECT *, EXISTS (FROM days o WHERE o.feature = d.feature AND o.user_id = d.user_id
                                AND o.event_date - d.event_date BETWEEN 1 AND 7) AS comes_back
FROM days d
