-- Every order row, cleaned, checked on its own and priced.
WITH typed AS (
    SELECT seq, batch_date, sent_at,
           if(order_id IN (FROM missing_tokens), NULL, order_id) AS order_id,
           if(customer_id IN (FROM missing_tokens), NULL, customer_id) AS customer_id,
           if(product_id IN (FROM missing_tokens), NULL, product_id) AS product_id,
           d.order_date, n.qty, n.unit_price, n.discount_pct,
           if(status IN (FROM missing_tokens), NULL, lower(trim(status, (FROM white_space))))
               AS status
    FROM raw_orders JOIN parse_mixed_dates d USING (seq) JOIN coerce_order_numbers n USING (seq)
)
SELECT *, qty * unit_price AS gross_amount,
       gross_amount * discount_pct / 100 AS discount_amount,
       gross_amount - discount_amount AS sales_amount,
       coalesce(order_id IS NOT NULL AND order_date IS NOT NULL AND qty > 0 AND unit_price > 0
                AND discount_pct BETWEEN 0 AND 100, false) AS fields_valid,
       coalesce(status IN ('paid', 'completed'), false) AS is_paid
FROM typed
