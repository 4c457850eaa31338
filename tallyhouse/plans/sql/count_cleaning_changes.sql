WITH cleaned(table_name, seq, column_name, clean) AS (
    SELECT 'raw_orders', seq,
           unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'qty', 'unit_price',
                   'discount_pct', 'status']),
           unnest([order_id, customer_id, product_id, order_date::TEXT, qty::TEXT, unit_price::TEXT,
                   discount_pct::TEXT, status])
    FROM typed_orders
    UNION ALL
    SELECT 'raw_customers', seq, unnest(['customer_id', 'name', 'province', 'email']),
           unnest([customer_id, name, province, email])
    FROM typed_customers
    UNION ALL
    SELECT 'raw_products', seq, unnest(['product_id', 'product_name', 'category', 'price']),
           unnest([product_id, product_name, category, price::TEXT])
    FROM typed_products
), received AS (
    SELECT * REPLACE (regexp_replace(column_name, '^pricing\.|\.name$', '') AS column_name)
    FROM raw_cells
), paired AS (
    SELECT *,
           MAP {'province': 'Unknown', 'email': 'unknown@example.com',
                'category': 'Unknown'}[column_name] AS fallback,
           coalesce(trim(value, (FROM white_space)), '') = ''
               OR column_name = 'category' AND value = 'None' AS is_absent
    FROM received LEFT JOIN cleaned USING (table_name, seq, column_name)
), judged AS (
    SELECT *, coalesce(is_absent AND clean = fallback, false) AS is_filled,
           NOT is_absent AND coalesce(clean IS NULL OR clean = fallback
               AND trim(sent, (FROM white_space)) <> fallback, false) AS is_given_up
    FROM paired
)
SELECT table_name, column_name, count(seq) AS row_count,
       count(clean) FILTER (NOT is_filled AND NOT is_given_up
                            AND if(regexp_matches(column_name, 'qty|price|pct'),
                                   regexp_matches(sent, '[^0-9.eE+-]'), sent <> clean)) AS rewritten_count,
       count(seq) FILTER (is_filled) AS filled_count,
       count(seq) FILTER (is_given_up) AS given_up_count
FROM judged GROUP BY ALL
