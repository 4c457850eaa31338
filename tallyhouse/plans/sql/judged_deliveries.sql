-- The first row of each order in each delivery, judged against that delivery alone.
SELECT *,
       CASE WHEN NOT fields_valid THEN 'invalid_order_fields'
            WHEN NOT is_paid THEN 'status_not_paid_or_completed'
            WHEN NOT EXISTS (FROM typed_customers c WHERE c.customer_id = o.customer_id
                             AND c.batch_date = o.batch_date) THEN 'unknown_customer'
            WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = o.product_id
                             AND p.batch_date = o.batch_date) THEN 'unknown_product'
       END AS reject_reason
FROM typed_orders o
QUALIFY row_number() OVER (PARTITION BY order_id, batch_date ORDER BY seq) = 1
