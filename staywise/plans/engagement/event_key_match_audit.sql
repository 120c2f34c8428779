-- uses: account_rows, clean_product_events
WITH judged AS (
    SELECT customer_id, 1 AS one,
           CASE WHEN customer_id IS NULL THEN 'missing'
                WHEN customer_id IN (SELECT CAST(customer_id AS VARCHAR) FROM account_rows) THEN 'matched'
                WHEN number IS NULL THEN 'malformed'
                WHEN number NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                WHEN number NOT IN (SELECT customer_id FROM account_rows) THEN 'no_subscription'
                ELSE 'repairable' END AS outcome
    FROM (SELECT *, TRY_CAST(regexp_extract(customer_id, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS number
          FROM clean_product_events)
)
SELECT outcome, count(one) AS events, count(DISTINCT customer_id) AS distinct_keys
FROM (SELECT unnest(['matched', 'missing', 'malformed', 'unknown_customer',
                     'no_subscription', 'repairable']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
