-- isnan is avoided: over a Parquet file DuckDB can answer it with false for NaN.
-- uses: event_times
SELECT * FROM (SELECT DISTINCT user_id, customer_id, event_type, event_time AS timestamp,
                      if(isfinite(e.session_duration) OR isinf(e.session_duration), e.session_duration, 0)
                          AS session_duration
               FROM product_events e LEFT JOIN event_times USING (raw_timestamp))
WHERE session_duration < 86400
