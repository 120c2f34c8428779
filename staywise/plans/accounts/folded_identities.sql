SELECT customer_id, nullif(lower(trim(company_name, ' ')), '') AS name,
       nullif(lower(trim(split_part(contact_email, '@', 2), ' ')), '') AS domain
FROM customers
