WITH compared AS (
    SELECT 'dim_user' AS table_name, user_id AS natural_id,
           unnest(['email', 'city', 'phone', 'username', 'first_name', 'last_name', 'street', 'zipcode']) AS column_name,
           to_json(stored) AS old_row, to_json(incoming) AS new_row
    FROM dim_user stored JOIN {{current_users}} incoming USING (user_id)
    UNION ALL
    SELECT 'dim_product', product_id, unnest(['price', 'rating', 'rating_count', 'title', 'category']),
           to_json(stored), to_json(incoming)
    FROM dim_product stored JOIN {{current_products}} incoming USING (product_id)
)
SELECT table_name, natural_id, column_name,
       column_name IN ('email', 'city', 'phone', 'price', 'rating', 'rating_count') AS applied
FROM compared
WHERE (old_row ->> column_name) IS DISTINCT FROM (new_row ->> column_name)
