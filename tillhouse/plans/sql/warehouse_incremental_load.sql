WITH users AS {{upsert_users}}, products AS {{upsert_products}}
SELECT * REPLACE (order_line_id + (SELECT coalesce(max(order_line_id), 0) FROM fact_orders) AS order_line_id)
FROM (WITH dim_user AS (FROM users), dim_product AS (FROM products) FROM {{loaded_cart_lines}})
