WITH labels(label) AS (SELECT ['same_delivery', 'earlier_delivery', 'later_delivery', 'none'])
SELECT seq,
       label[(SELECT coalesce(min([2, 1, 3][sign(c.batch_date - o.batch_date) + 2]), 4)
              FROM raw_customers c WHERE c.customer_id = o.customer_id)] AS customer_match,
       label[(SELECT coalesce(min([2, 1, 3][sign(p.batch_date - o.batch_date) + 2]), 4)
              FROM raw_products p WHERE p.product_id = o.product_id)] AS product_match
FROM typed_orders o, labels
