-- uses: churn_tests
SELECT * EXCLUDE (feature) FROM churn_tests WHERE feature IS NULL
