-- uses: signup_cohorts
WITH ages AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-03-01'))) AS age
    FROM signup_cohorts GROUP BY cohort_month
), billed AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date) AS age, sum(total_usd) AS amount
    FROM billing_invoices JOIN subscriptions USING (subscription_id) JOIN signup_cohorts USING (customer_id)
    GROUP BY ALL
)
SELECT cohort_month, CAST(age AS INTEGER) AS age_months, cohort_size,
       CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age) AS DOUBLE) / cohort_size AS value_per_customer
FROM ages LEFT JOIN billed USING (cohort_month, age)
