SELECT 'orders' AS feed, seq, reject_reason, order_id
FROM judged_orders WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'customers', seq, 'missing_id', NULL FROM typed_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'products', seq, 'missing_id', NULL FROM raw_products WHERE product_id IS NULL
