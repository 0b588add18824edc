SELECT row_number() OVER (ORDER BY pos) AS product_key,
       * EXCLUDE (pos, rating_fits) REPLACE (price::double AS price, rating::double AS rating)
FROM {{current_products}}
