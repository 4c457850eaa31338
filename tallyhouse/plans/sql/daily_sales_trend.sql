WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM stored_sales
), series AS (
    SELECT province, order_date AS sales_day, count(order_id) AS order_count,
           coalesce(sum(sales_amount), 0) AS net_sales
    FROM (FROM days, (SELECT DISTINCT province FROM labelled_facts WHERE order_date IS NOT NULL))
    LEFT JOIN labelled_facts USING (province, order_date)
    GROUP BY ALL
)
SELECT *, sum(net_sales) OVER (PARTITION BY province ORDER BY sales_day ROWS 6 PRECEDING) AS sales_7d,
       sum(net_sales) OVER (PARTITION BY province, last_day(sales_day) ORDER BY sales_day)
           AS month_to_date
FROM series
