SELECT placed_at::date AS sale_date, category, count(*) AS lines, sum(quantity)::bigint AS units,
       sum(price::decimal(28,2) * quantity)::double AS gross_amount,
       count(*) FILTER (fetched_at > placed_at + INTERVAL 24 HOURS) AS late_lines
FROM {{cart_items}} JOIN dim_product USING (product_id)
WHERE placed_at IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
