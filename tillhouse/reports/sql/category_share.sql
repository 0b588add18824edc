SELECT category, amount::double AS revenue, amount::double / nullif(sum(amount) OVER (), 0)::double AS share
FROM (SELECT category, sum(revenue) AS amount FROM fact_orders JOIN dim_product USING (product_key) GROUP BY ALL)
