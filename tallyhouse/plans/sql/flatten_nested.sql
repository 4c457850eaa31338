SELECT seq, product_id, product_name, category.name AS category, pricing.price AS price
FROM raw_products
