SELECT count(DISTINCT order_id) AS total_orders,
       count(*) AS total_line_items,
       sum(revenue)::double AS total_revenue,
       round(sum(revenue) * 100 / count(revenue)) / 100 AS avg_line_revenue,
       sum(discount_amt)::double AS total_discounts
FROM fact_orders
