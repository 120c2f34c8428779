-- uses: engagement_segments
SELECT segment, count(*) AS events, avg(session_duration) AS avg_duration, quantile_cont(session_duration, 0.25) AS p25,
       quantile_cont(session_duration, 0.5) AS p50, quantile_cont(session_duration, 0.75) AS p75
FROM clean_product_events JOIN engagement_segments USING (customer_id)
GROUP BY segment
