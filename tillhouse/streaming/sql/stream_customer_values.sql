SELECT user_key, count(DISTINCT order_id) AS total_orders, sum(quantity)::bigint AS units_bought,
       sum(revenue)::double AS lifetime_value, min(order_date) AS first_order, max(order_date) AS last_order
FROM fact_orders WHERE user_key IS NOT NULL
GROUP BY user_key
