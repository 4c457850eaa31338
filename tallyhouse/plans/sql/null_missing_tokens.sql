WITH nulled AS (
    SELECT seq,
           if(customer_id IN (FROM missing_tokens), NULL, customer_id) AS customer_id,
           if(name IN (FROM missing_tokens), NULL, name) AS name,
           if(province IN (FROM missing_tokens), NULL, province) AS province,
           if(email IN (FROM missing_tokens), NULL, email) AS email
    FROM raw_customers
)
SELECT *, (4 - list_count([customer_id, name, province, email]))::INT AS missing_fields FROM nulled
