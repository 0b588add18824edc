WITH buyers AS (
    SELECT user_key, (max(max(order_date)) OVER () - max(order_date))::int AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(revenue), 0) AS spent, count(*) OVER () AS n
    FROM fact_orders WHERE user_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_key
)
SELECT user_key, recency_days, frequency, spent::double AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::int AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::int AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::int AS m_score
FROM buyers
