WITH earnings AS (
    SELECT product_id, coalesce(sum(revenue), 0) AS amount
    FROM dim_product LEFT JOIN fact_orders USING (product_key)
    GROUP BY product_key, product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS covered, sum(amount) OVER () AS total
    FROM earnings WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::double AS revenue, place, covered::double / total::double AS cumulative_share,
       CASE WHEN covered - amount < total * 0.8 THEN 'A' WHEN covered - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL
SELECT product_id, amount, NULL, NULL, 'none' FROM earnings WHERE amount <= 0
