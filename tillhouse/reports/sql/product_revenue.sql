SELECT product_id, title, category, price::double AS price, rating::double AS rating, rating_count,
       sum(quantity)::bigint AS units_sold,
       sum(revenue)::double AS total_revenue,
       round(sum(discount_pct) * 10 / count(discount_pct)) / 10 AS avg_discount_pct
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST
