-- Every stored fact with its month, province and category.
SELECT s.*, coalesce(strftime(order_date, '%Y-%m'), 'Unknown') AS order_month, product_name,
       coalesce(province, 'Unknown') AS province, coalesce(category, 'Unknown') AS category
FROM stored_sales s
LEFT JOIN stored_customers USING (customer_id)
LEFT JOIN stored_products USING (product_id)
