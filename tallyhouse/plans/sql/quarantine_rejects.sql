SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status,
       reject_reason
FROM judged_orders WHERE reject_reason IS NOT NULL
