-- Every product row, cleaned.
SELECT seq, batch_date, sent_at, product_id, product_name,
       if(p.category.name NOT IN ('', 'None'), p.category.name, 'Unknown') AS category,
       number AS price
FROM raw_products p LEFT JOIN number_readings ON text = replace(pricing.price, ',', '')
