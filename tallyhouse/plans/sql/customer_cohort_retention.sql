WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM stored_sales WHERE order_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       datediff('month', cohort, order_date)::INT AS month_no, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(sales_amount), 0) AS net_sales
FROM dated JOIN sizes USING (cohort) GROUP BY cohort_month, month_no, cohort_size
