WITH customers AS (
    FROM (FROM typed_customers UNION ALL BY NAME FROM stored_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC NULLS LAST) = 1
), products AS (
    FROM (FROM typed_products UNION ALL BY NAME FROM stored_products)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC NULLS LAST) = 1
), facts AS (
    FROM (FROM judged_rows WHERE reject_reason IS NULL UNION ALL BY NAME FROM stored_sales)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) = 1
)
SELECT 'dim_customer' AS table_name, customer_id AS key_value, name, province, email FROM customers
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, product_id AS key_value, product_name, category, price
FROM products
UNION ALL BY NAME
SELECT 'fact_sales' AS table_name, order_id AS key_value, order_date, qty, status,
       if(isnan(sales_amount), NULL, sales_amount) AS sales_amount
FROM facts
