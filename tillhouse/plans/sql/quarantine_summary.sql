WITH dim_user AS {{build_user_dimension}}, dim_product AS {{build_product_dimension}}, judged AS (
    SELECT 'users' AS source, pos, CASE
        WHEN user_id IS NULL THEN 'missing_id' WHEN length(username) > 50 THEN 'unfit_username'
        WHEN length(email) > 100 THEN 'unfit_email' WHEN length(first_name) > 50 THEN 'unfit_first_name'
        WHEN length(last_name) > 50 THEN 'unfit_last_name' WHEN length(phone) > 30 THEN 'unfit_phone'
        WHEN length(city) > 80 THEN 'unfit_city' WHEN length(street) > 100 THEN 'unfit_street'
        WHEN length(zipcode) > 20 THEN 'unfit_zipcode' WHEN lat IS NULL THEN 'unfit_lat' WHEN lng IS NULL THEN 'unfit_lng'
    END AS reason FROM {{flat_users}}
    UNION ALL
    SELECT 'products', pos, CASE
        WHEN product_id IS NULL THEN 'missing_id' WHEN length(title) > 200 THEN 'unfit_title'
        WHEN price IS NULL THEN 'unfit_price' WHEN length(category) > 80 THEN 'unfit_category'
        WHEN NOT rating_fits THEN 'unfit_rating'
    END FROM {{flat_products}}
    UNION ALL
    SELECT 'carts', pos, if(user_key IS NULL, 'unknown_user', NULL) FROM raw_carts LEFT JOIN dim_user USING (user_id)
    UNION ALL
    SELECT 'lines', pos, CASE
        WHEN product_key IS NULL THEN 'unknown_product' WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'unfit_quantity'
        WHEN abs((price::decimal(28,2) - printf('%.2f', price * discount_pct / 100)::decimal(18,2)) * quantity) >= 10000000000
        THEN 'unfit_revenue'
    END FROM {{number_cart_orders}} JOIN {{cart_items}} USING (pos) LEFT JOIN dim_product USING (product_id)
)
SELECT source, reason, count(*) AS quarantined, min(pos) AS first_pos, sum(count(*)) OVER (PARTITION BY source)::bigint AS input_rows
FROM judged GROUP BY source, reason QUALIFY reason IS NOT NULL
