SELECT category,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::bigint AS units_sold,
       sum(revenue)::double AS total_revenue,
       round(sum(unit_price) * 100 / count(unit_price)) / 100 AS avg_price,
       round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST
