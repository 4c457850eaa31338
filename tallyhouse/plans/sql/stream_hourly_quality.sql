SELECT sent_at::DATE AS sent_day, hour(sent_at)::INT AS sent_hour, count(*) AS row_count,
       count(*) FILTER (NOT fields_valid) AS invalid_rows,
       count(*) FILTER (fields_valid AND NOT is_paid) AS unpaid_rows
FROM typed_orders GROUP BY ALL
