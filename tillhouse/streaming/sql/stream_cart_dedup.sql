SELECT id AS cart_id, user_id, placed_at, coalesce(len(products), 0)::int AS items,
       coalesce(list_sum(list_transform(products, lambda item: coalesce(item.quantity, 1))), 0)::bigint AS units
FROM (SELECT DISTINCT id, user_id, placed_at, products FROM raw_carts)
