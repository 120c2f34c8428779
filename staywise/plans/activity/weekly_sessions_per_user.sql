-- uses: timed_user_activity
SELECT year, week, count(*) AS users, CAST(sum(n) AS BIGINT) AS sessions, avg(n) AS avg_sessions,
       CAST(median(n) AS DOUBLE) AS median_sessions, max(n) AS max_sessions
FROM (SELECT CAST(isoyear(event_date) AS INTEGER) AS year, CAST(week(event_date) AS INTEGER) AS week, user_id,
             count(*) AS n
      FROM timed_user_activity GROUP BY ALL)
GROUP BY ALL
