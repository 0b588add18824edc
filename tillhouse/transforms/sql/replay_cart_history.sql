WITH copies AS (
    SELECT pos, row_number() OVER (ORDER BY turn, pos) AS order_id,
           DATE '2023-01-01' + floor((turn * slots + slot)::double / (100 * slots) * 1168)::int AS order_date
    FROM (SELECT *, unnest(range(100)) AS turn FROM {{cart_slots}} SEMI JOIN dim_user USING (user_id))
)
SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id,
       sum(quantity)::bigint AS units, sum(price::decimal(28,2) * quantity)::double AS gross_amount
FROM copies JOIN {{cart_items}} USING (pos) JOIN dim_product USING (product_id)
WHERE price IS NOT NULL
GROUP BY ALL
