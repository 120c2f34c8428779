-- uses: customer_values
SELECT *, row_number() OVER w AS value_rank, sum(lifetime_value) OVER w AS cumulative_value,
       CAST(cumulative_value AS DOUBLE) / nullif(sum(lifetime_value) OVER (), 0) AS cumulative_share
FROM customer_values
WINDOW w AS (ORDER BY lifetime_value DESC, customer_id)
