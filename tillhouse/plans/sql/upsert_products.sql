WITH incoming AS {{current_products}}, merged AS (
    SELECT stored.*, 'unchanged' AS action FROM dim_product stored ANTI JOIN incoming USING (product_id)
    UNION ALL
    SELECT stored.* REPLACE (incoming.price AS price, incoming.rating AS rating, incoming.rating_count AS rating_count),
           if([stored.price, stored.rating, stored.rating_count]
              IS DISTINCT FROM [incoming.price, incoming.rating, incoming.rating_count], 'updated', 'unchanged')
    FROM dim_product stored JOIN incoming USING (product_id)
    UNION ALL
    SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY pos),
           * EXCLUDE (pos, rating_fits), 'inserted'
    FROM incoming ANTI JOIN dim_product USING (product_id)
)
SELECT * REPLACE (price::double AS price, rating::double AS rating) FROM merged
