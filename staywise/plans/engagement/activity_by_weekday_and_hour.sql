-- uses: clean_product_events
SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday, CAST(slot % 24 AS INTEGER) AS hour, count(timestamp) AS events,
       count(DISTINCT customer_id) AS customers, avg(session_duration) AS avg_duration
FROM range(168) AS slots (slot)
LEFT JOIN clean_product_events ON slot = (isodow(timestamp) - 1) * 24 + hour(timestamp)
GROUP BY slot
