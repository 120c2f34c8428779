-- uses: onboarding_progress
SELECT stage_index, stage, count(*) AS customers, count(churned_at) AS churned_customers,
       count(churned_at) / count(*) AS churn_rate
FROM (FROM customers JOIN team_members USING (customer_id) JOIN onboarding_progress ON user_id = member_id
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stage_index DESC) = 1)
GROUP BY stage_index, stage
