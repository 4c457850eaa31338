SELECT customer_id, name, province, email FROM typed_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
