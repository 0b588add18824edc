WITH listed AS (
    SELECT id AS product_id, fetched_at AS listed_at, arg_max(price, pos) AS price_then
    FROM raw_products WHERE id IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
), items AS (
    FROM {{cart_items}}
    JOIN (SELECT product_id, arg_max(price_then, listed_at) AS price_now FROM listed GROUP BY ALL) USING (product_id)
)
SELECT pos, item_index, items.product_id, quantity, max(listed_at) AS listed_at,
       arg_max(price_then, listed_at) AS price_then, price_now
FROM items LEFT JOIN listed ON listed.product_id = items.product_id AND listed_at <= placed_at
GROUP BY ALL
