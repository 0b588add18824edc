SELECT year,
       sum(revenue)::double AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       round(sum(revenue) * 100 / count(revenue)) / 100 AS avg_order_revenue
FROM fact_orders JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year NULLS LAST
