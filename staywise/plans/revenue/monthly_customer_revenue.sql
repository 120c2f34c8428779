-- Each customer's recurring revenue at the end of every month through March 2025.
-- uses: utc_subscriptions
WITH priced AS (
    SELECT * FROM utc_subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND price IS NOT NULL
)
SELECT customer_id, CAST(m AS DATE) AS month,
       sum(if(start_date <= last_day(m) AND coalesce(end_date > last_day(m), true), price, 0)) AS amount
FROM (SELECT *, unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM priced),
                                       TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS m
      FROM priced)
GROUP BY ALL
