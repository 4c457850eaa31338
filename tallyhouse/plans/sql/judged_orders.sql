-- The first row of each order, judged.
SELECT * FROM judged_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
