SELECT order_id, customer_id, product_id
FROM judged_orders ANTI JOIN stored_customers USING (customer_id) WHERE NOT customer_known
