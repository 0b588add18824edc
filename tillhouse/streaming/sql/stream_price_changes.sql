WITH records AS (
    SELECT pos, id AS product_id, fetched_at, printf('%.2f', price)::double AS new_price
    FROM raw_products WHERE id IS NOT NULL AND price IS NOT NULL
)
SELECT pos, product_id, fetched_at,
       coalesce(lag(new_price) OVER (PARTITION BY product_id ORDER BY pos), price::double) AS old_price, new_price
FROM records LEFT JOIN dim_product USING (product_id)
QUALIFY old_price != new_price
