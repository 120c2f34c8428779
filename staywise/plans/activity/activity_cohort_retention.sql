-- uses: timed_user_activity
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', event_date) AS DATE) AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM timed_user_activity
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS age_weeks,
       (SELECT count(DISTINCT user_id) FROM weeks o WHERE o.cohort_week = w.cohort_week) AS cohort_size,
       count(DISTINCT user_id) AS active_users,
       active_users / (SELECT count(DISTINCT user_id) FROM weeks o WHERE o.cohort_week = w.cohort_week)
           AS retention_rate
FROM weeks w
GROUP BY cohort_week, monday
