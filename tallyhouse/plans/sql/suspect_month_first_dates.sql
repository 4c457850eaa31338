WITH texts AS (
    SELECT seq, sent_at::DATE AS sent_day, trim(order_date, chars) AS text,
           try_strptime(text, '%d/%m/%Y')::DATE AS a, try_strptime(text, '%m/%d/%Y')::DATE AS b
    FROM raw_orders, (FROM white_space)
)
SELECT seq, sent_day,
       if(a BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', a, NULL) AS day_first,
       if(b BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', b, NULL) AS month_first
FROM texts
WHERE regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND month_first IS NOT NULL
  AND (day_first IS NULL OR abs(month_first - sent_day) < abs(day_first - sent_day))
