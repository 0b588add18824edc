SELECT DISTINCT order_id, product_key FROM fact_orders WHERE order_id IS NOT NULL AND product_key IS NOT NULL
