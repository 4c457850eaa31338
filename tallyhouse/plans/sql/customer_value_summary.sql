WITH buyers AS (
    SELECT customer_id, count(*) AS n, sum(sales_amount::DECIMAL(28, 6)) AS total,
           min(order_date) AS first_date, max(order_date) AS last_date,
           (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INT AS spend_score
    FROM stored_sales SEMI JOIN stored_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, coalesce(n, 0) AS order_count, coalesce(total, 0)::DOUBLE AS net_sales,
       first_date, last_date,
       ((SELECT max(order_date) FROM stored_sales) - last_date)::INT AS recency_days, spend_score
FROM stored_customers LEFT JOIN buyers USING (customer_id)
