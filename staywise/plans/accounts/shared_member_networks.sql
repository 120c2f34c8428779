-- uses: shared_member_pairs
WITH RECURSIVE links AS (
    SELECT customer_1 AS a, customer_2 AS b FROM shared_member_pairs
    UNION SELECT customer_2, customer_1 FROM shared_member_pairs
), reach (customer_id, other) AS (
    SELECT a, a FROM links
    UNION SELECT b, other FROM reach JOIN links ON a = customer_id AND other < b
)
SELECT customer_id, network_id, count(*) OVER w AS network_size, count(churned_at) OVER w AS churned_accounts
FROM (SELECT customer_id, min(other) AS network_id FROM reach GROUP BY customer_id) JOIN customers USING (customer_id)
WINDOW w AS (PARTITION BY network_id)
