WITH earlier AS {{stream_cart_facts}}, users AS {{upsert_users}}, products AS {{upsert_products}}
FROM (
    WITH dim_user AS (FROM users), dim_product AS (SELECT * REPLACE (price::decimal(10,2) AS price) FROM products)
    FROM {{stream_cart_facts}}
) ANTI JOIN earlier USING (pos, item_index)
