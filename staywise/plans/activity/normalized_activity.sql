-- uses: event_times
SELECT *, CASE WHEN event_time IS NULL THEN 'no_time' WHEN customer_id IS NULL THEN 'no_customer'
               WHEN user_id IS NULL THEN 'no_user' END AS problem
FROM (SELECT log_id,
             TRY_CAST(regexp_extract(coalesce(l.customer_id, customerid), '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT)
                 AS customer_id,
             nullif(coalesce(member_id, userid), 0) AS user_id,
             event_time, CAST(event_time AS DATE) AS event_date, event_type, session_duration_sec, plan_tier
      FROM user_activity_logs l LEFT JOIN event_times USING (raw_timestamp))
