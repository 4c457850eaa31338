-- The product dimension after a load of the whole feed.
SELECT * FROM clean_products WHERE product_id IS NOT NULL
UNION ALL
SELECT * FROM stored_products ANTI JOIN clean_products USING (product_id)
