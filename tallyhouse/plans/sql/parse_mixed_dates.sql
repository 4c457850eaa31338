WITH shaped AS (
    SELECT seq, trim(order_date, chars) AS text,
           CASE WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN 1
                WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN 2
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 3
                WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 4 END AS shape,
           CASE shape WHEN 1 THEN try_strptime(text, '%Y/%m/%d')
                      WHEN 2 THEN try_strptime(text, '%Y-%m-%d')
                      WHEN 3 THEN try_strptime(text, '%d/%m/%Y')
                      WHEN 4 THEN try_strptime(text, '%d-%b-%Y') END::DATE AS day,
           day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' AS plausible
    FROM raw_orders, (FROM white_space)
)
SELECT seq, if(plausible, day, NULL) AS order_date, if(plausible, shape, NULL) AS format_no,
       if(plausible, day::VARCHAR, NULL) AS iso_text
FROM shaped
