SELECT pos, item_index, user_key, product_key, quantity, price::double AS unit_price,
       CASE WHEN user_key IS NULL THEN 'unknown_user' WHEN product_key IS NULL THEN 'unknown_product'
            WHEN price IS NULL THEN 'no_price' ELSE 'kept' END AS outcome
FROM {{cart_items}} LEFT JOIN dim_user USING (user_id) LEFT JOIN dim_product USING (product_id)
