-- Every value of the feeds, as sent and with missing ones nulled. An extra row without a seq
-- keeps the columns of an empty table listed.
WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT * EXCLUDE (batch_date, sent_at) FROM raw_orders UNION ALL BY NAME SELECT NULL AS seq)
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE seq)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT seq, customer_id, name, province, email FROM raw_customers
          UNION ALL BY NAME SELECT NULL AS seq)
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE seq)))
    UNION ALL
    SELECT 'raw_products', seq,
           unnest(['product_id', 'product_name', 'category.name', 'pricing.price']),
           unnest([product_id, product_name, category.name, pricing.price])
    FROM (FROM raw_products UNION ALL BY NAME SELECT NULL AS seq)
)
SELECT *, if(table_name <> 'raw_products' AND sent IN (FROM missing_tokens), NULL, sent) AS value
FROM cells
