SELECT order_date, product_id, count(*) AS order_count, coalesce(sum(qty), 0) AS units,
       coalesce(sum(sales_amount), 0) AS net_sales
FROM insert_new_facts WHERE order_date IS NOT NULL GROUP BY ALL
