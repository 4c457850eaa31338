WITH states AS (
    SELECT *, [name, province, email] AS state FROM typed_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY seq) = 1
), starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT customer_id, (row_number() OVER timeline)::INT AS version_no, name, province, email,
       batch_date AS valid_from, lead(batch_date) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY customer_id ORDER BY batch_date)
