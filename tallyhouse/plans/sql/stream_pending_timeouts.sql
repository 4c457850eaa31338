WITH pending AS (
    SELECT order_id, min(sent_at) AS pending_since FROM typed_orders
    WHERE order_id IS NOT NULL AND status = 'pending' GROUP BY ALL
), spans AS (
    SELECT *, (SELECT min(sent_at) FROM typed_orders o
               WHERE o.order_id = p.order_id AND sent_at >= pending_since
                 AND status IN ('paid', 'completed', 'cancelled')) AS settled_at
    FROM pending p
)
SELECT * FROM spans
WHERE pending_since + INTERVAL 72 HOUR < (SELECT max(sent_at) FROM raw_orders)
  AND (settled_at IS NULL OR settled_at > pending_since + INTERVAL 72 HOUR)
