-- uses: clean_product_events
SELECT CAST(timestamp AS DATE) AS event_date, event_type, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM clean_product_events
GROUP BY ALL
