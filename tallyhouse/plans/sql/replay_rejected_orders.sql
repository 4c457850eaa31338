WITH customers AS (
    SELECT customer_id, min(batch_date) AS since
    FROM (SELECT customer_id, batch_date FROM typed_customers
          UNION ALL SELECT customer_id, DATE '-infinity' FROM stored_customers)
    GROUP BY ALL
), products AS (
    SELECT product_id, min(batch_date) AS since
    FROM (SELECT product_id, batch_date FROM raw_products
          UNION ALL SELECT product_id, DATE '-infinity' FROM stored_products)
    GROUP BY ALL
)
SELECT batch_date, order_id, reject_reason,
       if(c.since IS NULL OR p.since IS NULL, NULL, greatest(batch_date, c.since, p.since))
           AS released_on,
       if(released_on IS NULL, NULL, o.sales_amount) AS sales_amount
FROM judged_deliveries o
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
WHERE reject_reason IN ('unknown_customer', 'unknown_product')
