SELECT discount_pct, orders, units_sold, total_discount_given AS total_discounts, net_revenue
FROM {{discount_impact}}
ORDER BY discount_pct NULLS LAST
