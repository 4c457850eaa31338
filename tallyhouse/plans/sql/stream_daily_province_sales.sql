SELECT order_date, province, count(*) AS order_count, sum(sales_amount) AS net_sales
FROM transform_sales JOIN clean_customers USING (customer_id) GROUP BY ALL
