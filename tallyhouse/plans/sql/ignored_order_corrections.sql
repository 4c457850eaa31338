WITH versions AS (
    SELECT order_id, seq, coalesce(reject_reason, 'accepted') AS outcome,
           if(reject_reason IS NULL, sales_amount, 0) AS sales,
           (customer_id, product_id, order_date, qty, unit_price, discount_pct, status) AS fields
    FROM judged_rows WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS row_count, arg_min(outcome, seq) AS first_outcome,
       arg_max(outcome, seq) AS last_outcome, arg_min(sales, seq) AS first_sales,
       arg_max(sales, seq) AS last_sales
FROM versions GROUP BY ALL HAVING arg_min(fields, seq) IS DISTINCT FROM arg_max(fields, seq)
