WITH fates AS (
    SELECT seq, coalesce(reject_reason, 'accepted') AS outcome,
           if(reject_reason IS NULL, sales_amount, 0)::DECIMAL(28, 6) AS amount
    FROM judged_orders
    UNION ALL
    SELECT seq, 'duplicate', 0 FROM dropped_duplicate_orders
)
SELECT outcome, count(seq) AS row_count,
       count(seq) / greatest((SELECT count(*) FROM raw_orders), 1) AS row_share,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS net_sales
FROM unnest(['duplicate', 'invalid_order_fields', 'status_not_paid_or_completed',
             'unknown_customer', 'unknown_product', 'accepted']) AS outcomes(outcome)
LEFT JOIN fates USING (outcome)
GROUP BY outcome
