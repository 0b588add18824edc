WITH RECURSIVE items AS {{basket_items}}, totals AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, ceil(n / 10000)) AS needed FROM items
), occurrences(order_id, products) AS (
    SELECT DISTINCT order_id, []::bigint[] FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_key) AS grown
    FROM occurrences JOIN items USING (order_id)
    WHERE len(products) = 0 OR product_key > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM totals)
)
SELECT array_to_string(products, ',') AS product_keys, len(products)::int AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM totals) AS support
FROM occurrences WHERE len(products) > 1
GROUP BY products
