-- uses: monthly_customer_revenue
SELECT later.month, count(*) AS customers, CAST(sum(earlier.amount) AS DECIMAL(28, 2)) AS starting_revenue,
       CAST(sum(later.amount) AS DOUBLE) / sum(earlier.amount) AS net_retention,
       CAST(sum(least(later.amount, earlier.amount)) AS DOUBLE) / sum(earlier.amount) AS gross_retention
FROM monthly_customer_revenue earlier
JOIN monthly_customer_revenue later
  ON later.customer_id = earlier.customer_id AND later.month = earlier.month + INTERVAL 12 MONTH
WHERE earlier.amount > 0
GROUP BY later.month
