-- uses: engagement_segments, feature_churn_test
SELECT (SELECT count(*) FROM account_rows) AS account_rows, (SELECT count(*) FROM product_events) AS event_rows,
       (SELECT count(*) FROM clean_product_events) AS cleaned_rows,
       (SELECT count(*) FROM merge_customer_events) AS merged_rows,
       (SELECT count(*) FROM engagement_segments WHERE segment = 'Low Engagement') AS low_customers,
       (SELECT count(*) FROM engagement_segments WHERE segment = 'Medium Engagement') AS medium_customers,
       (SELECT count(*) FROM engagement_segments WHERE segment = 'High Engagement') AS high_customers,
       p_value, verdict
FROM feature_churn_test
