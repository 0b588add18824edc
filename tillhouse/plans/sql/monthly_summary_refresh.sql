WITH lines AS (
    SELECT order_date, order_id, quantity, revenue, false AS staged FROM fact_orders
    UNION ALL
    SELECT order_date, order_id, quantity, revenue::varchar::decimal(38,2), true FROM fact_orders_staging
)
SELECT date_trunc('month', order_date)::date AS month_start, count(*) AS lines, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::bigint AS units, coalesce(sum(revenue), 0)::double AS revenue, bool_or(staged) AS refreshed
FROM lines WHERE order_date IS NOT NULL
GROUP BY ALL
