WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_key))::date AS cohort_month
    FROM fact_orders WHERE user_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_key) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::int AS months_since, cohort_size,
       count(DISTINCT user_key) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(revenue), 0)::double AS revenue
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
