SELECT category, count(*) AS lines,
       if(count(DISTINCT net_price) > 1, regr_slope(ln(quantity), ln(net_price)), NULL) AS elasticity,
       if(count(DISTINCT net_price) > 1, regr_intercept(ln(quantity), ln(net_price)), NULL) AS intercept
FROM fact_orders JOIN dim_product USING (product_key)
WHERE quantity > 0 AND net_price > 0
GROUP BY category
