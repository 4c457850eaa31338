WITH pairs AS (
    SELECT order_id, s.order_id IS NULL AS only_stored, w.order_id IS NULL AS only_source,
           s.sales_amount AS source_sales, w.sales_amount AS warehouse_sales,
           [pair[1] IS NOT DISTINCT FROM pair[2] OR coalesce(abs(pair[1] - pair[2]) <= 1e-6, false)
            FOR pair IN [[s.qty, w.qty], [s.unit_price, w.unit_price],
                         [s.discount_pct, w.discount_pct], [s.gross_amount, w.gross_amount],
                         [s.discount_amount, w.discount_amount], [s.sales_amount, w.sales_amount]]]
               AS near,
           concat_ws(',',
                     if(s.customer_id = w.customer_id, NULL, 'customer_id'),
                     if(s.product_id = w.product_id, NULL, 'product_id'),
                     if(s.order_date = w.order_date, NULL, 'order_date'),
                     if(near[1], NULL, 'qty'), if(near[2], NULL, 'unit_price'),
                     if(near[3], NULL, 'discount_pct'), if(s.status = w.status, NULL, 'status'),
                     if(near[4], NULL, 'gross_amount'), if(near[5], NULL, 'discount_amount'),
                     if(near[6], NULL, 'sales_amount')) AS changed
    FROM transform_sales s FULL JOIN stored_sales w USING (order_id)
)
SELECT order_id,
       CASE WHEN only_stored THEN 'only_stored' WHEN only_source THEN 'only_source'
            ELSE 'changed' END AS difference,
       if(difference = 'changed', changed, NULL) AS changed_columns, source_sales, warehouse_sales
FROM pairs WHERE changed <> ''
