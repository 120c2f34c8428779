-- Plan changes with the customer's tickets of the 30 days before.
-- uses: plan_changes, utc_tickets
SELECT *, (SELECT count(*) FROM utc_tickets t
           WHERE t.customer_id = c.customer_id
             AND t.created_at BETWEEN c.changed_at - INTERVAL 30 DAY AND c.changed_at) AS tickets
FROM plan_changes c
