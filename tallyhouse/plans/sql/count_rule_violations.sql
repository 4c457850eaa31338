WITH failures AS (
    SELECT [if(order_id IS NOT NULL, NULL, 'order_id'), if(order_date IS NOT NULL, NULL, 'order_date'),
            if(qty > 0, NULL, 'qty'), if(unit_price > 0, NULL, 'unit_price'),
            if(discount_pct BETWEEN 0 AND 100, NULL, 'discount_pct'), if(is_paid, NULL, 'status'),
            if(customer_known, NULL, 'customer'), if(product_known, NULL, 'product')] AS failed
    FROM judged_orders
)
SELECT rule_name, count(failed) AS checked_rows,
       count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
       count(*) FILTER (list_contains(failed, rule_name) AND list_count(failed) = 1) AS sole_failures
FROM unnest(['order_id', 'order_date', 'qty', 'unit_price', 'discount_pct', 'status', 'customer',
             'product']) AS rules(rule_name)
LEFT JOIN failures ON true
GROUP BY ALL
