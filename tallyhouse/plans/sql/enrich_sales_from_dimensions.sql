SELECT order_id, province, category, unit_price, price AS catalogue_price,
       unit_price - price AS price_gap, sales_amount
FROM transform_sales JOIN clean_customers USING (customer_id) JOIN clean_products USING (product_id)
