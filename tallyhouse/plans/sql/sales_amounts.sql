SELECT order_id, status, gross_amount, discount_amount, sales_amount
FROM judged_orders WHERE fields_valid
