SELECT order_line_id, order_id, order_date, first_name || ' ' || last_name AS customer, city,
       title AS product, category, quantity, unit_price::double AS unit_price,
       discount_pct::double AS discount_pct, revenue::double AS revenue
FROM fact_orders JOIN dim_user USING (user_key) JOIN dim_product USING (product_key)
