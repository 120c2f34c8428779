-- uses: churn_tests
SELECT * EXCLUDE (dof) FROM churn_tests WHERE feature IS NOT NULL
