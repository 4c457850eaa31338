WITH facts AS (
    SELECT 'before' AS phase, province, category, sales_amount FROM labelled_facts
    UNION ALL
    SELECT 'after', coalesce(province, 'Unknown'), coalesce(category, 'Unknown'), sales_amount
    FROM insert_new_facts
    LEFT JOIN loaded_customers USING (customer_id)
    LEFT JOIN loaded_products USING (product_id)
)
SELECT phase, province, category, count(*) AS order_count,
       coalesce(sum(sales_amount) FILTER (NOT isnan(sales_amount)), 0) AS net_sales
FROM facts
GROUP BY ALL
