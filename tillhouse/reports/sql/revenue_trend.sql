SELECT year, month, month_name, concat(year, '-', printf('%02d', month)) AS period,
       total_revenue AS revenue, total_orders AS orders
FROM {{monthly_revenue}}
ORDER BY year NULLS LAST, month NULLS LAST
