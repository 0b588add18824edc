-- The product feed, cleaned. printf rounds by the exact binary value.
SELECT pos, id AS product_id, coalesce(title, '') AS title,
       try_cast(printf('%.2f', coalesce(price, 0)) AS decimal(10,2)) AS price,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(category, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS category,
       left(coalesce(description, ''), 300) AS description, coalesce(image, '') AS image_url,
       try_cast(rating.rate::varchar AS decimal(3,1)) AS rating, rating.count AS rating_count,
       raw_products.rating.rate IS NULL OR try_cast(raw_products.rating.rate::varchar AS decimal(3,1)) IS NOT NULL AS rating_fits
FROM raw_products
