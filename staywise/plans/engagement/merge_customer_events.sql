-- uses: account_rows, clean_product_events
SELECT *, end_date IS NOT NULL AS churned,
       bool_or(event_type IS NOT DISTINCT FROM 'feature_x_used') OVER (PARTITION BY customer_id) AS used_feature_x
FROM (SELECT * REPLACE (CAST(customer_id AS VARCHAR) AS customer_id) FROM account_rows)
LEFT JOIN clean_product_events USING (customer_id)
