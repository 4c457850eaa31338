WITH products AS (
    SELECT product_id, sum(sales_amount::DECIMAL(28, 6)) AS own
    FROM stored_sales GROUP BY ALL HAVING own > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(own) OVER best_first AS reached,
           sum(own) OVER () AS total
    FROM products WINDOW best_first AS (ORDER BY own DESC, product_id)
)
SELECT product_id, own::DOUBLE AS net_sales, rank_no, reached / total AS cumulative_share,
       CASE WHEN 100 * (reached - own) < 80 * total THEN 'A'
            WHEN 100 * (reached - own) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
