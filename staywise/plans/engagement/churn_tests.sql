-- The test over the merged rows (a null feature) and the test of each feature over the customers.
-- DuckDB has no erfc: the tail is a power series for small statistics and a continued fraction for large ones.
-- uses: merge_customer_events
WITH accounts AS (
    SELECT m.customer_id, bool_or(churned_at IS NOT NULL) AS churned,
           coalesce(list(DISTINCT event_type) FILTER (event_type != ''), []) AS features
    FROM merge_customer_events m JOIN customers c ON m.customer_id = CAST(c.customer_id AS VARCHAR)
    GROUP BY m.customer_id
), observations AS (
    SELECT feature, list_contains(features, feature) AS used, churned
    FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(features))) FROM accounts)) AS feature FROM accounts)
    UNION ALL SELECT NULL, used_feature_x, churned FROM merge_customer_events
    UNION ALL SELECT NULL, NULL, NULL
), statistics AS (
    SELECT feature, count(*) FILTER (NOT used AND NOT churned) AS n00, count(*) FILTER (NOT used AND churned) AS n01,
           count(*) FILTER (used AND NOT churned) AS n10, count(*) FILTER (used AND churned) AS n11,
           count(used) * greatest(abs(n00 * n11 - n01 * n10) - count(used) / 2, 0) ** 2
               / nullif(1e0 * (n00 + n01) * (n10 + n11) * (n00 + n10) * (n01 + n11), 0) AS chi2
    FROM observations GROUP BY feature
), tails AS (
    SELECT *, CASE WHEN chi2 < 8
                   THEN 1 - sqrt(2 * chi2 / pi()) * exp(-chi2 / 2)
                            * list_reduce([1e0 * k FOR k IN range(60, 0, -1)], lambda s, k: 1 + s * chi2 / (2 * k + 1))
                   ELSE sqrt(2 / pi()) * exp(-chi2 / 2)
                        / list_reduce([1e0 * k FOR k IN range(200, 0, -1)], lambda s, k: sqrt(chi2) + k / s) END AS tail
    FROM statistics
)
SELECT * EXCLUDE (tail), if(chi2 IS NULL, NULL, 1) AS dof, if(tail < 1e-300, 0, tail) AS p_value,
       CASE WHEN chi2 IS NULL THEN 'insufficient_data'
            WHEN tail < 0.05 THEN 'reject' ELSE 'fail_to_reject' END AS verdict
FROM tails
