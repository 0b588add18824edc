WITH listed AS (
    SELECT id AS product_id, fetched_at, printf('%.2f', arg_max(price, pos))::double AS price
    FROM raw_products WHERE id IS NOT NULL AND raw_products.price IS NOT NULL
    GROUP BY ALL
), starts AS (
    FROM listed QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at)
)
SELECT product_id, (row_number() OVER timeline)::int AS version, price, fetched_at AS valid_from,
       lead(fetched_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY product_id ORDER BY fetched_at)
