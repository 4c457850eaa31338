SELECT order_month, province, category, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(gross_amount), 0) AS gross_sales,
       coalesce(sum(discount_amount), 0) AS discounts, coalesce(sum(sales_amount), 0) AS net_sales
FROM labelled_facts GROUP BY CUBE (order_month, province, category) HAVING count(*) > 0
