-- uses: folded_identities
WITH addresses AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS team
    FROM (SELECT DISTINCT customer_id, name, domain, lower(trim(email, ' ')) AS address
          FROM team_members JOIN folded_identities USING (customer_id) WHERE address != '')
)
SELECT a.customer_id AS customer_1, b.customer_id AS customer_2, count(*) AS shared_members,
       count(*) / (max(a.team + b.team) - count(*)) AS jaccard,
       coalesce(a.name = b.name, false) AS same_name, coalesce(a.domain = b.domain, false) AS same_domain
FROM addresses a JOIN addresses b ON a.address = b.address AND a.customer_id < b.customer_id
GROUP BY ALL
