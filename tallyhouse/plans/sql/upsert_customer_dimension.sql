WITH incoming AS (
    SELECT customer_id, name, province, email FROM typed_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, seq) = 1
), merged AS (
    FROM incoming UNION ALL FROM stored_customers ANTI JOIN incoming USING (customer_id)
)
SELECT m.*, CASE WHEN s.customer_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS change_type
FROM merged m LEFT JOIN stored_customers s ON s.customer_id = m.customer_id
