WITH copies AS (
    SELECT 'raw_orders' AS table_name, batch_date, order_id, count(*) AS n FROM typed_orders GROUP BY ALL
    UNION ALL SELECT 'raw_customers', batch_date, customer_id, count(*) FROM typed_customers GROUP BY ALL
    UNION ALL SELECT 'raw_products', batch_date, product_id, count(*) FROM raw_products GROUP BY ALL
)
SELECT table_name, batch_date, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS duplicate_keys, sum(n - 1)::BIGINT AS surplus_rows,
       max(n) AS max_copies
FROM copies GROUP BY ALL
