SELECT year, month, month_name,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::bigint AS units_sold,
       sum(revenue)::double AS total_revenue,
       round(sum(revenue) * 100 / count(revenue)) / 100 AS avg_line_revenue
FROM fact_orders JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year NULLS LAST, month NULLS LAST
