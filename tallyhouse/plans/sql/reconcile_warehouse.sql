WITH comparisons AS (
    SELECT unnest(['whole_table', 'batch_keys', 'new_keys', 'blind_append']) AS comparison
), source_side AS (
    SELECT * FROM comparisons, (FROM transform_sales)
    WHERE comparison <> 'new_keys' OR order_id NOT IN (SELECT order_id FROM stored_sales)
), warehouse_side AS (
    SELECT 'whole_table' AS comparison, * FROM insert_new_facts
    UNION ALL SELECT 'batch_keys', * FROM insert_new_facts SEMI JOIN transform_sales USING (order_id)
    UNION ALL SELECT 'new_keys', * FROM insert_new_facts ANTI JOIN stored_sales USING (order_id)
    UNION ALL SELECT 'blind_append', * FROM stored_sales
    UNION ALL SELECT 'blind_append', * FROM transform_sales
), measured AS (
    SELECT side, comparison, count(*) AS n, count(DISTINCT order_id) FILTER (copies > 1) AS repeated,
           round(sum(sales_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total
    FROM (SELECT *, count(*) OVER (PARTITION BY side, comparison, order_id) AS copies
          FROM (SELECT 's' AS side, * FROM source_side UNION ALL SELECT 'w', * FROM warehouse_side))
    GROUP BY ALL
)
SELECT comparison, coalesce(s.n, 0) AS source_valid_rows, coalesce(w.n, 0) AS warehouse_rows,
       coalesce(w.repeated, 0) AS duplicate_order_ids, coalesce(s.total, 0) AS source_total_sales,
       coalesce(w.total, 0) AS warehouse_total_sales,
       if(source_valid_rows = warehouse_rows AND source_total_sales = warehouse_total_sales
          AND duplicate_order_ids = 0, 'PASS', 'FAIL') AS status
FROM comparisons
LEFT JOIN (FROM measured WHERE side = 's') s USING (comparison)
LEFT JOIN (FROM measured WHERE side = 'w') w USING (comparison)
