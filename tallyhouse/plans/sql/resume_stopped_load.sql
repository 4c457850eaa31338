SELECT order_id, sales_amount, province, email, category, price
FROM insert_new_facts
LEFT JOIN loaded_customers USING (customer_id)
LEFT JOIN loaded_products USING (product_id)
