SELECT order_id, count(DISTINCT (user_key, order_date)) AS purchases, count(DISTINCT user_key) > 1 AS several_customers,
       min(order_date) AS first_date, max(order_date) AS last_date, sum(revenue)::double AS revenue
FROM fact_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING several_customers OR count(DISTINCT order_date) > 1
