WITH sizes(table_name, rows_before, rows_after, differing, total_sales) AS (
    SELECT 'dim_customer', (SELECT count(*) FROM stored_customers), count(*),
           (SELECT count(*) FROM (FROM loaded_customers EXCEPT FROM stored_customers)), NULL
    FROM loaded_customers
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM stored_products), count(*),
           (SELECT count(*) FROM (FROM loaded_products EXCEPT FROM stored_products)), NULL
    FROM loaded_products
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM stored_sales), count(*),
           (SELECT count(*) FROM (FROM insert_new_facts EXCEPT FROM stored_sales)),
           coalesce(sum(sales_amount), 0)
    FROM insert_new_facts
)
SELECT table_name, rows_before, rows_after, rows_after - rows_before AS inserted_rows,
       differing - inserted_rows AS changed_rows, total_sales
FROM sizes
