SELECT order_id, NOT (fields_valid AND is_paid) AS is_quarantined,
       coalesce(if(order_id IS NULL, 'order_id', NULL), if(order_date IS NULL, 'order_date', NULL),
                if(qty > 0, NULL, 'qty'), if(unit_price > 0, NULL, 'unit_price'),
                if(discount_pct BETWEEN 0 AND 100, NULL, 'discount_pct'),
                if(is_paid, NULL, 'status')) AS failed_field
FROM judged_orders
