WITH months AS (
    SELECT category, year, month, coalesce(sum(revenue), 0) AS amount
    FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.year, m.month, m.amount::double AS revenue, earlier.amount::double AS prior_revenue,
       if(earlier.amount > 0, m.amount::double / earlier.amount::double, NULL) AS revenue_ratio,
       (sum(m.amount) OVER (PARTITION BY m.category, m.year ORDER BY m.month))::double AS ytd_revenue
FROM months m
LEFT JOIN months earlier
  ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month = m.month AND earlier.year = m.year - 1
