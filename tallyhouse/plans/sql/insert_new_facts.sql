SELECT * FROM stored_sales
UNION ALL
SELECT * FROM transform_sales ANTI JOIN stored_sales USING (order_id)
