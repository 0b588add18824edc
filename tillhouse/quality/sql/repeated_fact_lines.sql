SELECT first_line_id, last_line_id, order_id, product_key, copies, (revenue * (copies - 1))::double AS surplus_revenue
FROM (
    SELECT * EXCLUDE (order_line_id), min(order_line_id) AS first_line_id, max(order_line_id) AS last_line_id,
           count(*) AS copies
    FROM fact_orders GROUP BY ALL
)
WHERE copies > 1
