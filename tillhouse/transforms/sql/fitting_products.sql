FROM {{flat_products}}
WHERE product_id IS NOT NULL AND price IS NOT NULL AND rating_fits AND length(title) <= 200 AND length(category) <= 80
