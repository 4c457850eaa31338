SELECT order_id, customer_id, product_id
FROM clean_orders SEMI JOIN stored_customers USING (customer_id)
