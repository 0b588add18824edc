WITH dangling AS (
    SELECT 'date_key' AS key_name, date_key AS key_value, order_id FROM fact_orders_staging ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'user_key', user_key, order_id FROM fact_orders_staging ANTI JOIN dim_user USING (user_key)
    UNION ALL
    SELECT 'product_key', product_key, order_id FROM fact_orders_staging ANTI JOIN dim_product USING (product_key)
)
SELECT key_name, key_value, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM dangling WHERE key_value IS NOT NULL
GROUP BY ALL
