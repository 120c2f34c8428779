-- uses: monthly_customer_revenue
SELECT month, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(if(earlier = 0, amount, 0)) AS DECIMAL(28, 2)) AS new_revenue,
       CAST(sum(if(amount = 0, -earlier, 0)) AS DECIMAL(28, 2)) AS lost_revenue,
       CAST(sum(if(earlier != 0 AND amount != 0, greatest(amount - earlier, 0), 0)) AS DECIMAL(28, 2)) AS expansion,
       CAST(sum(if(earlier != 0 AND amount != 0, least(amount - earlier, 0), 0)) AS DECIMAL(28, 2)) AS contraction
FROM (SELECT *, lag(amount, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS earlier
      FROM monthly_customer_revenue)
GROUP BY month
