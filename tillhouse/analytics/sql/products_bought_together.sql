WITH items AS {{basket_items}}, held AS (
    SELECT product_key, count(*) AS baskets FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_key, b.product_key AS partner_key, count(*) AS together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_key != b.product_key
    GROUP BY ALL
)
SELECT pairs.product_key,
       (row_number() OVER (PARTITION BY pairs.product_key ORDER BY together DESC, partner_key))::int AS place,
       partner_key, together, together / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM pairs JOIN held own USING (product_key) JOIN held other ON other.product_key = partner_key
QUALIFY place <= 5
