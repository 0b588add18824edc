SELECT year, category,
       (row_number() OVER (PARTITION BY year, category ORDER BY sum(revenue) DESC, product_id))::int AS place,
       product_id, title, sum(revenue)::double AS revenue
FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
WHERE fact_orders.revenue IS NOT NULL
GROUP BY year, category, product_id, title
QUALIFY place <= 5
