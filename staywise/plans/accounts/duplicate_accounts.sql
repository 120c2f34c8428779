WITH seats AS (
    SELECT customer_id, company_name, lower(company_name) AS name, split_part(contact_email, '@', 2) AS domain, email
    FROM team_members JOIN customers USING (customer_id)
    WHERE contact_email IS NOT NULL
)
SELECT a.customer_id AS customer_1, b.customer_id AS customer_2, a.company_name AS company_1,
       b.company_name AS company_2, domain AS domain_1, domain AS domain_2, email AS overlapping_member_email
FROM seats a JOIN seats b USING (name, domain, email)
WHERE a.customer_id < b.customer_id
