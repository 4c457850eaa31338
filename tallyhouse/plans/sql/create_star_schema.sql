WITH filled AS (
    SELECT 'dim_customer' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM stored_customers)
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'dim_product', * FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM stored_products)
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'fact_sales', * FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM stored_sales)
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT table_name, column_name,
       CASE WHEN column_name = 'order_date' THEN 'date'
            WHEN regexp_matches(column_name, '(qty|price|pct|amount)$') THEN 'double'
            ELSE 'string' END AS data_type,
       (table_name, column_name) IN (('dim_customer', 'customer_id'), ('dim_product', 'product_id'),
                                     ('fact_sales', 'order_id')) AS is_key,
       row_count, filled_count
FROM filled
