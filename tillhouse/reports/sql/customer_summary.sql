SELECT user_id, first_name || ' ' || last_name AS customer_name, email, city,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::bigint AS units_bought,
       sum(revenue)::double AS lifetime_value,
       min(order_date) AS first_order,
       max(order_date) AS last_order
FROM fact_orders JOIN dim_user USING (user_key)
GROUP BY ALL
ORDER BY lifetime_value DESC NULLS FIRST
