SELECT (3 - grouping(year) - grouping(quarter) - grouping(category))::int AS level, year, quarter, category,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_key) AS customers,
       sum(quantity)::bigint AS units, sum(revenue)::double AS revenue
FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
GROUP BY ROLLUP (year, quarter, category)
HAVING count(*) > 0
