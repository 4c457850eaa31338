SELECT o.order_id,
       coalesce(reject_reason, if(s.order_id IS NULL, 'inserted', 'already_stored')) AS outcome,
       CASE outcome WHEN 'inserted' THEN o.sales_amount WHEN 'already_stored' THEN s.sales_amount END
           AS sales_amount
FROM judged_orders o LEFT JOIN stored_sales s ON s.order_id = o.order_id
