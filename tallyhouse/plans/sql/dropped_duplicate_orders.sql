WITH keyed AS (
    SELECT seq, if(order_id IN (FROM missing_tokens), NULL, order_id) AS id,
           [order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status]
               AS fields
    FROM raw_orders
)
SELECT seq, id AS order_id, first(seq) OVER copies AS kept_seq, row_number() OVER copies AS copy_no,
       fields IS NOT DISTINCT FROM first(fields) OVER copies AS is_exact
FROM keyed WINDOW copies AS (PARTITION BY id ORDER BY seq) QUALIFY copy_no > 1
