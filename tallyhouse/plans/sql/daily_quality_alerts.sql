WITH days AS (
    SELECT sent_at::DATE AS sent_day, count(*) AS row_count,
           count(*) FILTER (NOT fields_valid) AS invalid_rows
    FROM typed_orders GROUP BY ALL
)
SELECT *, invalid_rows / row_count AS invalid_share,
       sum(invalid_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_share,
       coalesce(invalid_rows * sum(row_count) OVER earlier
                > 2 * sum(invalid_rows) OVER earlier * row_count, false) AS is_alert
FROM days
WINDOW earlier AS (
    ORDER BY sent_day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
