-- Every text in the feeds that is a number, with its value.
WITH texts AS (
    SELECT unnest([qty, unit_price, discount_pct]) AS text FROM raw_orders
    UNION
    SELECT replace(pricing.price, ',', '') FROM raw_products
)
SELECT text, try_cast(trim(text, chars) AS DOUBLE) AS number
FROM texts, (FROM white_space)
WHERE regexp_full_match(trim(text, chars), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND isfinite(number)
