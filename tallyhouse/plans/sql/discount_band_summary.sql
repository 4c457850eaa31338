SELECT category,
       CASE WHEN discount_pct < 0 THEN 'invalid' WHEN discount_pct = 0 THEN 'none'
            WHEN discount_pct <= 10 THEN 'low' WHEN discount_pct <= 25 THEN 'medium'
            WHEN discount_pct <= 100 THEN 'high' ELSE 'invalid' END AS band,
       count(*) AS order_count, coalesce(sum(gross_amount), 0) AS gross_sales,
       coalesce(sum(discount_amount), 0) AS discounts, coalesce(sum(sales_amount), 0) AS net_sales,
       100 * discounts / nullif(gross_sales, 0) AS effective_pct
FROM labelled_facts GROUP BY category, band
