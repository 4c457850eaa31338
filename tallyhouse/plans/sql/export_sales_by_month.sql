SELECT order_month, count(*) AS row_count, min(order_date)::VARCHAR AS first_date,
       max(order_date)::VARCHAR AS last_date, coalesce(sum(sales_amount), 0) AS net_sales
FROM labelled_facts GROUP BY ALL
