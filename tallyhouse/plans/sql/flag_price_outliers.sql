SELECT order_id, product_id, unit_price, median(unit_price) OVER product AS median_price,
       count(*) OVER product AS product_sales,
       CASE WHEN unit_price > 4 * median_price THEN 'high'
            WHEN unit_price < median_price / 4 THEN 'low' END AS direction
FROM transform_sales WINDOW product AS (PARTITION BY product_id) QUALIFY direction IS NOT NULL
