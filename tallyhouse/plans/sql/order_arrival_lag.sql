SELECT batch_date, count(*) AS order_count, count(*) FILTER (days < 0) AS future_orders,
       count(*) FILTER (days > 1) AS late_orders,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS p50_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days, max(days) AS max_days
FROM (SELECT batch_date, (sent_at::DATE - order_date)::INT AS days FROM judged_orders)
WHERE days IS NOT NULL GROUP BY ALL
