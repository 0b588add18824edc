WITH rated AS (
    SELECT category, rating, coalesce(sum(quantity), 0) AS units, coalesce(sum(revenue), 0) AS amount
    FROM dim_product LEFT JOIN fact_orders USING (product_key)
    WHERE rating IS NOT NULL
    GROUP BY product_key, category, rating
)
SELECT category, count(*) AS products,
       if(count(DISTINCT rating) > 1 AND count(DISTINCT units) > 1, corr(rating, units), NULL) AS units_correlation,
       if(count(DISTINCT rating) > 1 AND count(DISTINCT amount) > 1, corr(rating, amount), NULL) AS revenue_correlation
FROM rated
GROUP BY category
