WITH gaps AS (
    SELECT user_key, order_date - lag(order_date) OVER (PARTITION BY user_key ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT user_key, order_date FROM fact_orders WHERE user_key IS NOT NULL AND order_date IS NOT NULL)
)
SELECT user_key, count(*) AS order_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::int AS max_gap
FROM gaps
GROUP BY user_key
HAVING order_days > 1
