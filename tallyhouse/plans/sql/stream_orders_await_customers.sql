WITH waits AS (
    SELECT seq, epoch(first_seen - sent_at) AS seconds
    FROM typed_orders
    LEFT JOIN (SELECT customer_id, min(sent_at) AS first_seen FROM raw_customers GROUP BY ALL)
        USING (customer_id)
)
SELECT seq,
       CASE WHEN seconds <= 0 THEN 'known' WHEN seconds <= 168 * 3600 THEN 'waited' ELSE 'unknown' END
           AS outcome,
       CASE outcome WHEN 'known' THEN 0 WHEN 'waited' THEN seconds END AS wait_seconds
FROM waits
