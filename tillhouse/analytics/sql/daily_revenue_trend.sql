WITH days AS (
    SELECT full_date, count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0) AS amount
    FROM dim_date LEFT JOIN fact_orders USING (date_key)
    GROUP BY date_key, full_date
)
SELECT full_date, orders, amount::double AS revenue,
       avg(amount) OVER (ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7d,
       avg(amount) OVER (ORDER BY full_date RANGE INTERVAL 27 DAYS PRECEDING) AS avg_28d,
       (sum(amount) OVER (ORDER BY full_date))::double AS running_revenue
FROM days
