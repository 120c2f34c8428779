-- uses: ticketed_plan_changes
SELECT customer_id, previous_plan, current_plan, CAST(sum(tickets) AS BIGINT) AS tickets_before_downgrade
FROM ticketed_plan_changes
WHERE direction = 'downgrade' AND changed_at >= TIMESTAMP '2024-12-31'
GROUP BY ALL
HAVING tickets_before_downgrade > 3
ORDER BY customer_id
