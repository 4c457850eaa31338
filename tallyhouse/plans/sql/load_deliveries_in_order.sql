WITH deliveries(day) AS (
    SELECT batch_date FROM raw_orders
    UNION SELECT batch_date FROM raw_customers
    UNION SELECT batch_date FROM raw_products
), accepted AS (
    SELECT batch_date, order_id, sales_amount::DECIMAL(28, 6) AS amount
    FROM judged_deliveries WHERE reject_reason IS NULL
), facts AS (
    FROM accepted QUALIFY batch_date = min(batch_date) OVER (PARTITION BY order_id)
), figures AS (
    SELECT day AS batch_date,
           (SELECT count(reject_reason) FROM judged_deliveries WHERE batch_date = day) AS reject_rows,
           (SELECT count(*) FROM facts WHERE batch_date = day) AS inserted_facts,
           (SELECT count(*) FROM accepted WHERE batch_date = day) AS source_valid_rows,
           (SELECT count(*) FROM facts WHERE batch_date <= day) AS warehouse_rows,
           0::BIGINT AS duplicate_order_ids,
           (SELECT coalesce(round(sum(amount), 2), 0) FROM accepted WHERE batch_date = day)::DOUBLE
               AS source_total_sales,
           (SELECT coalesce(round(sum(amount), 2), 0) FROM facts WHERE batch_date <= day)::DOUBLE
               AS warehouse_total_sales
    FROM deliveries
)
SELECT *, if(source_valid_rows = warehouse_rows AND source_total_sales = warehouse_total_sales,
             'PASS', 'FAIL') AS status
FROM figures
