SELECT title, category, rating::double AS rating, price::double AS price,
       sum(quantity)::bigint AS units_sold,
       sum(revenue)::double AS revenue
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
