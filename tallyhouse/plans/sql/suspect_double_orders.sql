SELECT order_id, lag(order_id) OVER alike AS previous_order_id,
       epoch(sent_at - lag(sent_at) OVER alike) AS gap_seconds, sales_amount
FROM judged_orders WHERE reject_reason IS NULL
WINDOW alike AS (
    PARTITION BY customer_id, product_id, order_date, qty, unit_price ORDER BY sent_at, seq
)
QUALIFY gap_seconds <= 600
