-- The customer dimension after a load of the whole feed.
SELECT * FROM clean_customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT * FROM stored_customers ANTI JOIN clean_customers USING (customer_id)
