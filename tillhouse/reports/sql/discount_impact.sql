SELECT discount_pct::double AS discount_pct,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::bigint AS units_sold,
       sum(discount_amt)::double AS total_discount_given,
       sum(revenue)::double AS net_revenue
FROM fact_orders
GROUP BY ALL
ORDER BY 1 NULLS LAST
