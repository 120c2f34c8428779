-- uses: signup_cohorts, utc_customers
SELECT cohort_month, CAST(age AS INTEGER) AS age_months, count(*) AS cohort_size,
       count(*) FILTER (coalesce(date_diff('month', cohort_month, churned_at) > age, true)) AS retained,
       retained / cohort_size AS retention_rate
FROM (SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-03-01'))) AS age
      FROM signup_cohorts JOIN utc_customers USING (customer_id))
GROUP BY cohort_month, age
