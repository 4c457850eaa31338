WITH monthly AS (
    SELECT order_month, category, product_id, product_name, count(*) AS order_count,
           sum(sales_amount::DECIMAL(28, 6)) AS total
    FROM labelled_facts WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY total DESC, product_id))::INT
           AS rank_no,
       product_id, product_name, order_count, total::DOUBLE AS net_sales
FROM monthly QUALIFY rank_no <= 5
