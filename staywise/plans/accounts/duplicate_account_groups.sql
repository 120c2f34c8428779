-- uses: duplicate_accounts, customer_values
WITH RECURSIVE links AS (
    SELECT customer_1 AS a, customer_2 AS b FROM duplicate_accounts
    UNION SELECT customer_2, customer_1 FROM duplicate_accounts
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT b, other FROM reach JOIN links ON a = customer_id AND other < b
)
SELECT customer_id, group_id, count(*) OVER w AS group_size,
       CAST(coalesce(sum(lifetime_value) OVER w, 0) AS DECIMAL(28, 2)) AS group_lifetime_value
FROM (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id)
LEFT JOIN customer_values USING (customer_id)
WINDOW w AS (PARTITION BY group_id)
