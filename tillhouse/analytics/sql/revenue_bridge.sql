WITH sales AS (
    SELECT product_key, year(order_date)::int AS year, sum(quantity) AS units, sum(revenue) AS amount,
           min(order_date) AS first_day, max(order_date) AS last_day
    FROM fact_orders WHERE quantity > 0 AND revenue IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT product_key, year + 1 AS year, units AS old_units, amount AS old_amount FROM sales
)
SELECT category, year, coalesce(sum(old_amount), 0)::double AS prior_revenue, coalesce(sum(amount), 0)::double AS revenue,
       coalesce(sum((units - old_units) * (old_amount / old_units)), 0) AS volume_effect,
       coalesce(sum((amount / units - old_amount / old_units) * units), 0) AS price_effect,
       coalesce(sum(coalesce(amount, -old_amount)) FILTER (units IS NULL OR old_units IS NULL), 0)::double AS range_effect,
       (SELECT min(first_day) FROM sales) > make_date(year - 1, 1, 1)
           OR (SELECT max(last_day) FROM sales) < make_date(year, 12, 31) AS is_partial
FROM sales FULL JOIN earlier USING (product_key, year) JOIN dim_product USING (product_key)
WHERE year > (SELECT min(year) FROM sales) AND year <= (SELECT max(year) FROM sales)
GROUP BY category, year
