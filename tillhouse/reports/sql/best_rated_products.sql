SELECT title, category, rating::double AS rating, rating_count,
       sum(quantity)::bigint AS units_sold,
       sum(revenue)::double AS total_revenue
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY 3 DESC NULLS FIRST
