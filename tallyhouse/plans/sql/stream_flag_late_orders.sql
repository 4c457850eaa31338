SELECT seq, order_id, epoch(max(sent_at) OVER earlier - sent_at) AS seconds_behind
FROM raw_orders
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 24 * 3600
