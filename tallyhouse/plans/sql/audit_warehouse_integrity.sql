WITH priced AS (
    SELECT *, qty * unit_price AS gross, gross * discount_pct / 100 AS discount FROM stored_sales
), findings AS (
    SELECT order_id, unnest([
        if(customer_id IN (SELECT customer_id FROM stored_customers), NULL, 'orphan_customer'),
        if(product_id IN (SELECT product_id FROM stored_products), NULL, 'orphan_product'),
        if(order_date IS NOT NULL AND qty > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 100,
           NULL, 'invalid_fields'),
        if(status IN ('paid', 'completed'), NULL, 'invalid_status'),
        if(list_count([gross_amount, discount_amount, sales_amount]) = 3, NULL, 'missing_amount'),
        if(discount IS NOT NULL
           AND greatest(abs(gross_amount - gross), abs(discount_amount - discount),
                        abs(sales_amount - (gross - discount))) > 0.005, 'wrong_amount', NULL)
    ]) AS violation
    FROM priced
)
SELECT * FROM findings WHERE violation IS NOT NULL
