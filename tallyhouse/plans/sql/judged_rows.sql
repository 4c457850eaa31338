-- Every order row with the reason it would be rejected for, against the whole feeds.
WITH marked AS (
    SELECT *,
           EXISTS (FROM typed_customers c WHERE c.customer_id = o.customer_id) AS customer_known,
           EXISTS (FROM raw_products p WHERE p.product_id = o.product_id) AS product_known
    FROM typed_orders o
)
SELECT *,
       CASE WHEN NOT fields_valid THEN 'invalid_order_fields'
            WHEN NOT is_paid THEN 'status_not_paid_or_completed'
            WHEN NOT customer_known THEN 'unknown_customer'
            WHEN NOT product_known THEN 'unknown_product' END AS reject_reason
FROM marked
