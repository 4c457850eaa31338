SELECT 'source' AS side, count(*) AS row_count,
       coalesce(round(sum(COLUMNS('_amount$')::DECIMAL(28, 6)), 2), 0)::DOUBLE
FROM transform_sales
UNION ALL
SELECT 'warehouse', count(*),
       coalesce(round(sum(COLUMNS('_amount$')::DECIMAL(28, 6)), 2), 0)::DOUBLE
FROM stored_sales
