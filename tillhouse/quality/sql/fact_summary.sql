WITH per_order AS (
    SELECT coalesce(sum(revenue), 0) AS amount FROM fact_orders_staging WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT count(*) AS line_items, count(DISTINCT order_id) AS orders, count(DISTINCT user_key) AS users,
       count(DISTINCT product_key) AS products, coalesce(fsum(revenue), 0) AS total_revenue,
       (SELECT favg(amount) FROM per_order) AS avg_order_value,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM fact_orders_staging
