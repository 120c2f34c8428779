SELECT customer_id, company_name, contact_email, plan_id, status, start_date, end_date
FROM subscriptions JOIN customers USING (customer_id)
