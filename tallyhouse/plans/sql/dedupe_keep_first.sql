SELECT *
FROM (SELECT * REPLACE (if(order_id IN (FROM missing_tokens), NULL, order_id) AS order_id)
      FROM raw_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
