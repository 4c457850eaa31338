SELECT 'dim_customer' AS table_name, customer_id AS added_id, count(*) AS fact_count
FROM stored_sales ANTI JOIN stored_customers USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'dim_product', product_id, count(*)
FROM stored_sales ANTI JOIN stored_products USING (product_id) GROUP BY ALL
