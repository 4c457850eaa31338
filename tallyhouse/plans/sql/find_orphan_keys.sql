WITH orphans(dimension, orphan_id, order_count) AS (
    SELECT 'customer', customer_id, count(*) FROM judged_orders WHERE NOT customer_known GROUP BY ALL
    UNION ALL
    SELECT 'product', product_id, count(*) FROM judged_orders WHERE NOT product_known GROUP BY ALL
), listed(dimension, id) AS (
    SELECT 'customer', customer_id FROM clean_customers
    UNION ALL
    SELECT 'product', product_id FROM clean_products
)
SELECT o.*, (SELECT min(id) FROM listed l WHERE l.dimension = o.dimension
             AND lower(trim(id, chars)) = lower(trim(orphan_id, chars))) AS suggested_id
FROM orphans o, (FROM white_space)
