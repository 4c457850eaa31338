SELECT order_id, customer_id, product_id, customer_known, product_known FROM judged_orders
