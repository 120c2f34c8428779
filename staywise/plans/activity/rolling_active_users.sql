-- uses: timed_user_activity
SELECT d.event_date, count(DISTINCT user_id) FILTER (a.event_date = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (a.event_date >= d.event_date - 6) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT event_date FROM timed_user_activity) d
JOIN timed_user_activity a ON a.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date
