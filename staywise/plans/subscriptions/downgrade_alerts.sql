-- uses: ticketed_plan_changes
SELECT DISTINCT subscription_id, customer_id, changed_at AS downgraded_at, tickets
FROM ticketed_plan_changes
WHERE direction = 'downgrade' AND tickets > 3
