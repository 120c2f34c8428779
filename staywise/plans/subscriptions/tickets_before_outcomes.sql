-- uses: plan_changes, utc_customers, utc_tickets
WITH instants AS (
    SELECT customer_id, changed_at, direction AS outcome FROM plan_changes WHERE direction IN ('upgrade', 'downgrade')
    UNION
    SELECT customer_id, churned_at, 'churn' FROM utc_customers WHERE churned_at IS NOT NULL
)
SELECT outcome, count(*) AS moments, CAST(sum(n) AS BIGINT) AS tickets, avg(n) AS avg_tickets,
       count(*) FILTER (n > 3) AS moments_over_three
FROM (SELECT outcome, (SELECT count(*) FROM utc_tickets t
                       WHERE t.customer_id = i.customer_id
                         AND t.created_at BETWEEN i.changed_at - INTERVAL 30 DAY AND i.changed_at) AS n
      FROM instants i)
GROUP BY outcome
